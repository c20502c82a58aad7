"""Small raw tables built in tests, with the declared raw schemas."""

from __future__ import annotations

import datetime as dt

from cardlife.schemas import CARDS_RAW, COMPANIES_RAW, SUPPORT_TICKETS_RAW, TRANSACTIONS_RAW

D = dt.date


def companies(spark, rows):
    """rows: (company_id, name, kyb) with other columns filled."""
    data = [(cid, name, "Retail", "SMB", kyb, "Manager A", "Free") for cid, name, kyb in rows]
    return spark.createDataFrame(data, COMPANIES_RAW)


def txns(spark, rows):
    """rows: (id, company_id, date, amount_text[, status[, type[, card_id]]])."""
    data = []
    for r in rows:
        tid, cid, day, amount = r[:4]
        status = r[4] if len(r) > 4 else "success"
        ttype = r[5] if len(r) > 5 else "purchase"
        card = r[6] if len(r) > 6 else "CD1"
        data.append((tid, card, cid, day, amount, "USD", "Shop", "meals", ttype, status, dt.datetime(2024, 8, 1)))
    return spark.createDataFrame(data, TRANSACTIONS_RAW)


def cards(spark, rows):
    """rows: (card_id, company_id, issued, activation_text, status)."""
    data = [(cid, co, "Holder", "Virtual", issued, act, status, None) for cid, co, issued, act, status in rows]
    return spark.createDataFrame(data, CARDS_RAW)


def tickets(spark, rows):
    """rows: (ticket_id, company_id, created, resolved_text, satisfaction_text)."""
    data = [(tid, co, "Card Declined", "Low", "open", created, res, "Agent_01", sat) for tid, co, created, res, sat in rows]
    return spark.createDataFrame(data, SUPPORT_TICKETS_RAW)
