"""claimrisk: claim-severity modelling and portfolio loss risk on Apache Spark.

The package is organised by what the code does:

- ``sources``   reading the claim tables, CSV and JSON files, saved model bundles
- ``functions`` column-level building blocks (keyed random draws, moments, exact quantiles)
- ``operators`` DataFrame-to-DataFrame operators: profiling, features, models,
                evaluation, portfolio risk and claim triage
- ``plans``     end-to-end jobs over a folder of claim tables, one per report
- ``streaming`` Structured Streaming jobs over arriving claim submissions
"""

__version__ = "0.2.0"
