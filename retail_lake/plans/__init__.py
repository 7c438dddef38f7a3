"""Multi-step jobs: bronze ingestion (full and incremental), upload merge,
silver build, table generators and models.  Unlike the operators, these write
tables or fit models, so they trigger Spark jobs when called.
"""
