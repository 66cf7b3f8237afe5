"""pubrank: Spark jobs that turn raw game-store catalog exports into a ranked,
risk-weighted view of the publishers behind them.

Layers:
  sources    - read raw exports (Parquet landings, dirty CSV), write stage tables
  functions  - Column-expression building blocks (ids, markup, prices, dates, ...)
  operators  - DataFrame -> DataFrame jobs (cleaning, joins, rollups, segments, portfolio)
  plans      - composed jobs with the signature (spark, data_dir) -> DataFrame
  streaming  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
