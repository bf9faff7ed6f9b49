import os

import pytest

from leadflow.sources.export import CRM_HEADERS, read_leads_csv, write_leads_csv
from tests import factory


def test_csv_round_trip_with_awkward_text(spark, scratch):
    rows = [
        # Made-up notes with commas, quotes, newlines and non-ASCII text.
        {"lead_id": "A", "description": 'Called twice, "busy"\nline two, नमस्ते', "tags": ["vip", "vip"]},
        {"lead_id": "B", "email": None, "age": None, "tags": None, "last_name": "  Rao  "},
    ]
    raw = factory.leads(spark, rows)
    path = os.path.join(scratch, "export_csv")
    write_leads_csv(raw, path)
    back = read_leads_csv(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in raw.schema]
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_csv_null_token_and_header(spark, scratch):
    path = os.path.join(scratch, "hand.csv")
    header = ",".join(f" {f.name} " for f in factory.RAW_LEADS_SCHEMA.fields)
    cells = ["1", "LD1", "NA", "Rao", "", "", "Website", "Lead", "NA", "", "NA", "M", "Group Health", "", "3", "Agent A",
             "2024-01-02", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z", "", ""]
    with open(path, "w") as f:
        f.write(header + "\n" + ",".join(cells) + "\n")
    row = read_leads_csv(spark, path).collect()[0]
    assert row["first_name"] is None and row["city"] is None and row["age"] is None and row["email"] is None
    assert row["follow_up_count"] == 3.0 and row["tags"] is None


def test_csv_columns_are_found_by_header(spark, scratch):
    # Made-up exports in two column orders, with a column nobody asked for.
    headers = list(CRM_HEADERS)
    cells = ["LD1", "Rao", "NULL", "Lead", " Pune, West", "41", "M", "n/a", "1000.5", "", "Agent A", "2024-01-02"]
    for name, order in (("a.csv", 1), ("b.csv", -1)):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(",".join([*headers[::order], "Fax"]) + "\n")
            f.write(",".join(f'"{c}"' for c in [*cells[::order], "none"]) + "\n")
    rows = read_leads_csv(spark, scratch).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert (rows[0].city, rows[0].age, rows[0].premium_amount, rows[0].last_name) == (" Pune, West", 41.0, 1000.5, "Rao")
    assert rows[0].lead_source is None and rows[0].policy_type is None and rows[0].follow_up_count is None


def test_csv_without_a_needed_header_is_refused(spark, scratch):
    with open(os.path.join(scratch, "bad.csv"), "w") as f:
        f.write("Lead ID,Last Name\nLD1,Rao\n")
    with pytest.raises(ValueError, match="Address - City"):
        read_leads_csv(spark, scratch)


def test_csv_paths_may_hold_spaces_and_signs(spark, scratch):
    folder = os.path.join(scratch, "May export+1 100%25")
    os.mkdir(folder)
    with open(os.path.join(folder, "a b+c.csv"), "w") as f:
        f.write(",".join(CRM_HEADERS) + "\n" + ",".join(["LD1", "Rao"] + [""] * 10) + "\n")
    assert [r.lead_id for r in read_leads_csv(spark, folder).collect()] == ["LD1"]
