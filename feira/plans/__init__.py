"""Jobs over a folder of raw tables: each takes (spark, root) and returns a lazy DataFrame.

The zone jobs (bronze, silver, gold marts, full refresh) also write tables.
"""
