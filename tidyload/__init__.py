"""tidyload: turn messy spreadsheet exports into validated, analytics-ready Spark tables.

The package is organised by role:

* ``functions``  - column expressions: lenient integer and date parsing, text stripping,
  vocabulary mapping.
* ``operators``  - DataFrame-to-DataFrame steps: header clean-up, deduplication, integrity
  checks, reports, ordering.
* ``sources``    - readers: stored Parquet tables and ``.xlsx`` workbooks decoded on executors.
* ``sinks``      - CSV snapshots, stored-table refresh and merge, JDBC load.
* ``plans``      - the clinic scheduling jobs composed from the pieces above.
* ``streaming``  - Structured Streaming forms of the cleaning jobs.
"""

__version__ = "0.1.0"
