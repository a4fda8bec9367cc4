"""Training-data preparation: archives, chat formatting, quality, duplicates, decontamination and packing.

Every module holds one operator as functions on DataFrames and the query that applies it to a folder of tables.
"""
