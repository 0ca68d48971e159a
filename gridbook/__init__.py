"""gridbook: back-office data jobs of a gas and electricity retailer, written for Spark.

The package turns staged sales orders into customers and accounts, generates the
requests a retailer sends to network utilities and replays their responses into
account state, manages direct-debit mandates, collects invoices, prepares
correspondence data and audits data quality.  Every job is a function from Spark
DataFrames to Spark DataFrames; nothing is collected to the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
