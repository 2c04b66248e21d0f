"""tarmac: a Spark-native engine for loading, modelling and governing a layered flight warehouse.

Layers:
  functions  column expressions (cleaning, lenient parsing, exact percentages)
  sources    readers for stored tables and landed extract files
  operators  reusable DataFrame operators (keys, bag diffs, version history, row policies, profiles)
  plans      the warehouse model and its jobs: staging, star schema, reports, security, audit, loads
  streaming  Structured Streaming jobs over landed loads and query history
"""

__version__ = "0.1.0"
