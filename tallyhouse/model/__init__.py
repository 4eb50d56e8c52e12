"""The shop's data model: source collections, warehouse tables, marts and reporting periods."""

from tallyhouse.model.collections import (
    COLLECTIONS,
    EVENTS,
    PRODUCTS,
    SESSIONS,
    TICKETS,
    USERS,
    Collection,
)
from tallyhouse.model.marts import MARTS, SUPPORT_EFFICIENCY, USER_ACTIVITY, Mart
from tallyhouse.model.periods import Grain, MonthRange
from tallyhouse.model.tables import TableSpec

__all__ = [
    "COLLECTIONS",
    "EVENTS",
    "MARTS",
    "PRODUCTS",
    "SESSIONS",
    "SUPPORT_EFFICIENCY",
    "TICKETS",
    "USERS",
    "USER_ACTIVITY",
    "Collection",
    "Grain",
    "Mart",
    "MonthRange",
    "TableSpec",
]
