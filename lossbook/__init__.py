"""lossbook: motor-claims loading, data quality and loss/fraud reporting on Spark.

Plain functions from DataFrames to DataFrames:

* ``lossbook.sources``    - reading the star tables, the raw extract and CSV files;
  the versioned lake the loaders append to.
* ``lossbook.functions``  - shared Column builders: exact rounding, rates, RAG status,
  null tokens and flag parsing.
* ``lossbook.operators``  - reusable distributed operators: global row numbers and
  running sums, exact percentiles, cleaning, star building, validation.
* ``lossbook.plans``      - the reporting queries, dashboard datasets and load jobs.
* ``lossbook.streaming``  - continuous loading and counters over arriving extract files.
"""
