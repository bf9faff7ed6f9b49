"""The cleaning run every report starts from."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators.cleaning import FillValues, clean_leads, dedupe_leads, fill_values
from leadflow.sources.export import read_leads
from leadflow.sources.store import TableStore


@dataclass
class CleanRun:
    raw: DataFrame
    deduped: DataFrame
    store: TableStore

    @cached_property
    def fills(self) -> FillValues:
        """Exact medians, searched when a result first needs them."""
        return fill_values(self.deduped)

    def clean(self, keep_row_no: bool = False) -> DataFrame:
        return clean_leads(self.deduped, self.fills, keep_row_no=keep_row_no)


def run_cleaning(spark: SparkSession, data_dir: str) -> CleanRun:
    """De-duplicate the export once and store the kept rows.

    The kept rows are written to the shared folder so that the median passes
    and the report read stored columns instead of repeating the shuffle.
    """
    store = TableStore.for_input(spark, data_dir, area="staging")
    raw = read_leads(spark, data_dir)
    deduped = store.stage(dedupe_leads(raw), "deduped_leads")
    return CleanRun(raw=raw, deduped=deduped, store=store)


def cleaned_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned lead table of the export in ``data_dir``."""
    return run_cleaning(spark, data_dir).clean()


def lead_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned leads without age and premium, the two columns filled with medians.

    For reports that read neither: one pass over the columns they name, with
    no median search and nothing written.
    """
    deduped = dedupe_leads(read_leads(spark, data_dir))
    return clean_leads(deduped, FillValues(None, None), keep_row_no=True).drop("age", "premium_amount")
