"""Training-data operators: cleaning, labelling, deduplicating and encoding text.

Every operator takes and returns DataFrames and names the columns it reads, so
further columns in its input never clash with its own. Each module also holds
the job that applies its operator to a whole table of a landing folder.
"""
