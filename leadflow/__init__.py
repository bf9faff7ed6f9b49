"""leadflow: sales-pipeline analytics for insurance leads on Apache Spark.

The library cleans a raw CRM lead export and computes management reports,
lead scores, change-feed state and deal reconciliations as Spark DataFrames.
Modules:

* ``leadflow.sources``   -- readers for the lead export, change feed and deals,
                            and the versioned table store that jobs write to.
* ``leadflow.functions`` -- Column builders (won/lost tests, rates, rounding),
                            text and date rules, exact distributed quantiles.
* ``leadflow.operators`` -- DataFrame -> DataFrame transformations: cleaning,
                            validation, exploration, reports, scoring, changes,
                            deals, approximate statistics and learned scores.
* ``leadflow.plans``     -- jobs of ``(spark, data_dir)`` that read the tables,
                            run the operators and write their tables.
* ``leadflow.streaming`` -- Structured Streaming jobs over the change feed and
                            the export.
"""

__version__ = "0.1.0"
