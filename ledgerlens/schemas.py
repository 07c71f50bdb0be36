"""Fixed schemas of every table the jobs read or write.

Tables are always read with one of these schemas, never inferred, so a
missing or retyped column fails at once instead of silently producing a
different report.
"""

from pyspark.sql import types as T

SOURCE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity",
                  "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

# Raw invoice lines as landed from the shop feed (text dates and ids).
INVOICE_LINES = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DecimalType(18, 4)),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# The eight source columns as they appear in a landed CSV file.
RAW_CSV = T.StructType([f for f in INVOICE_LINES.fields if f.name in SOURCE_COLUMNS])

# Cleaned transactions: parsed types plus the line total.
TRANSACTIONS = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DecimalType(18, 4)),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("TotalPrice", T.DecimalType(18, 2)),
])

# The reporting database's transactions table.
DB_TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DecimalType(10, 2)),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("TotalPrice", T.DecimalType(12, 2)),
])

LANDING_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

RFM_VALUES = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Recency", T.IntegerType()),
    T.StructField("Frequency", T.LongType()),
    T.StructField("Monetary", T.DecimalType(18, 2)),
    T.StructField("LastPurchaseDate", T.DateType()),
])

RFM_SCORES = T.StructType(RFM_VALUES.fields + [
    T.StructField("R_Score", T.IntegerType()),
    T.StructField("F_Score", T.IntegerType()),
    T.StructField("M_Score", T.IntegerType()),
    T.StructField("RFM_Score", T.StringType()),
    T.StructField("RFM_Total", T.IntegerType()),
])

SEGMENTS = T.StructType(RFM_SCORES.fields + [T.StructField("Segment", T.StringType())])

RFM_METRICS = ["Recency", "Frequency", "Monetary"]
