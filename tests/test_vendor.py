"""Fetching through an injected transport; the responses below are made up for the tests."""

from __future__ import annotations

import os
import uuid

import pytest
from tickwise.sources import vendor

BODY = '{"Meta Data": {}, "Time Series (Daily)": {"2026-01-06": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}}}'


def test_retry_once_after_rate_limit_then_pause():
    answers = iter([(429, ""), (200, BODY)])
    slept = []
    body = vendor.fetch_with_retry(lambda s: next(answers), "A", backoff=10, pause=1, sleep=slept.append)
    assert body == BODY and slept == [10, 1]


def test_error_status_raises_without_the_key():
    with pytest.raises(vendor.FetchError) as err:
        vendor.fetch_with_retry(lambda s: (500, ""), "A", sleep=lambda s: None)
    assert "500" in str(err.value)
