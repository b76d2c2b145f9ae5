"""Alerts by organisation against the unchanged monitor and a plain search for organisations."""

from __future__ import annotations

import pytest

from volumewatch.plans import organisations

AS_OF = "2025-10-15"


def plain_organisations(accounts) -> dict:
    parents = [organisations.plain_words(a.client_parent_name_short) for a in accounts]
    known = sorted((p for p in parents if p), key=len)
    found = {}
    for account, parent in zip(accounts, parents, strict=True):
        own = parent or organisations.plain_words(account.client_name)
        start = next((p for p in known if own[: len(p)] == p), None)
        found[account.dimclientkey, account.client_name, account.client_parent_name_short] = start and " ".join(start)
    return found


def test_words_ignore_case_accents_and_strokes():
    assert organisations.plain_words(" Søren  ŁÓDŹ\tGmbH ") == ["soren", "lodz", "gmbh"]
    assert organisations.plain_words(None) == organisations.plain_words(" \t") == []
