"""Lookup of the library's jobs by name, for the tests."""

from __future__ import annotations

from attainment.plans import audits, cycles, geomean, individual, ingest, model, reports, reviews, streams

MODULES = (ingest, individual, geomean, reports, audits, cycles, streams, model, reviews)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
