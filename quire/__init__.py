"""quire: a Spark-native engine for reviewing large collections of legal documents.

Every public operator is a function over DataFrames: review grids (documents x questions
-> flagged, cited answers), phrase search and quotation audits, bulk redlining with tracked
changes, clause numbering, and the catalog, folder, entitlement and chat-log tables around
them.  Model calls are a pluggable backend; the default backends (recorded replies and
regex rules) are deterministic so every step can be checked.
"""

__version__ = "0.1.0"
