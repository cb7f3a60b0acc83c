"""feira: marketplace analytics on Spark.

Raw order, item, payment, review, customer, seller, product and location
exports are audited, cleaned into silver tables and summarised into
accounting, logistics and marketing marts. Operators are functions from
DataFrames to a lazy DataFrame; jobs read a folder of tables and return one.
"""

__version__ = "0.1.0"
