"""wasteline: Spark jobs for facility waste ledgers.

Turns hauler pickup exports and operating-room workbook logs, landed as
rows of cell text, into a typed, de-duplicated pickup ledger, a monthly
waste-per-surgery-hour efficiency index and the summaries a reporting page
needs, all as lazy DataFrame plans.
"""

__version__ = "0.1.0"
