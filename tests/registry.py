"""Name → job function, looked up in the plan and streaming modules."""

from __future__ import annotations

from toxlens.plans import accounts, corpus, evaluation, inference, profiling, review, training
from toxlens.streaming import jobs

MODULES = [corpus, profiling, training, evaluation, inference, accounts, review, jobs]


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)
