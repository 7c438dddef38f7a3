"""Table operators: functions that take DataFrames and return DataFrames.

None of them triggers a job; they compose with ``DataFrame.transform`` and
leave physical planning to Catalyst and adaptive execution.
"""
