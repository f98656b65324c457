"""roomledger: room-and-occupant data work on Spark.

The library turns raw room and student uploads into current tables, checks them
against the table rules (keys, lengths, enums, foreign keys), nests students
under their rooms, computes the room reports, exports JSON or XML, orders
version strings, and analyses the check-in log of the residents' apps.

Every operator is a function from DataFrames to DataFrames; only sinks and
load-time validation trigger Spark actions.
"""

__all__ = ["config"]
