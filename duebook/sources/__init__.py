"""Source table definitions and the text formats used for ingestion and export."""

from duebook.sources.tables import (
    ACTIVITY_LOG,
    CONTRACT_BASE,
    DAILY_TRANSACTIONS,
    DEFAULTERS_CHECK,
    DEFAULTERS_CHECK_ARCHIVE,
    FORGIVEN_CONTRACTS,
    PAYMENT_FILES,
    REPORT_SOURCES,
    REPOSSESSIONS,
    Book,
    SourceError,
    SourceTable,
)

__all__ = [
    "ACTIVITY_LOG",
    "CONTRACT_BASE",
    "DAILY_TRANSACTIONS",
    "DEFAULTERS_CHECK",
    "DEFAULTERS_CHECK_ARCHIVE",
    "FORGIVEN_CONTRACTS",
    "PAYMENT_FILES",
    "REPORT_SOURCES",
    "REPOSSESSIONS",
    "Book",
    "SourceError",
    "SourceTable",
]
