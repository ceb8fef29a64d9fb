"""A data mart for daily stock prices, built on PySpark.

Price files are merged into a staging table and averaged into a weekly fact table. The other
packages monitor data quality in both tables, report on them and analyse the price series.
"""
