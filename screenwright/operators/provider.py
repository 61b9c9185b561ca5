"""Calls to a screening provider, with retries.

A provider is whatever answers "which watch-list entries does this record
match": a client of a remote service, usually. It is called from the tasks, one
call for many records, and only records without an answer are sent again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

OUTCOME_TYPE = "request_id string, record_number long, attempts int, outcome string, risk_ids array<int>, error string"

#: Takes the records of one call and the call's number (from 1). Returns, in the order of the records, a list of risk
#: ids or the text of an error for each; an exception fails the call for all its records.
Provider = Callable[[pd.DataFrame, int], list[list[int] | str]]


def _call(provider: Provider, records: pd.DataFrame, number: int) -> list[list[int] | str]:
    try:
        answers = list(provider(records.reset_index(drop=True), number))
    except Exception as e:  # whatever a client raises is the outcome of its call
        return [f"{type(e).__name__}: {e}"] * len(records)
    if len(answers) != len(records):
        return [f"{len(answers)} answers for {len(records)} records"] * len(records)
    return answers


def answer_records(records: pd.DataFrame, provider: Provider, max_attempts: int, waits: list[float]) -> pd.DataFrame:
    """One outcome per record; ``waits`` are the seconds before the second call, the third and so on."""
    out = records[["request_id", "record_number"]].reset_index(drop=True)
    attempts, found, errors = [0] * len(out), [None] * len(out), [None] * len(out)
    left = list(range(len(out)))
    for number in range(1, max_attempts + 1):
        if not left:
            break
        if number > 1:
            time.sleep(waits[number - 2])
        for i, answer in zip(left, _call(provider, records.iloc[left], number)):
            attempts[i] = number
            found[i], errors[i] = (None, answer) if isinstance(answer, str) else (sorted(set(answer)), None)
        left = [i for i in left if errors[i] is not None]
    outcomes = ["ok" if e is None else "failed" for e in errors]
    return out.assign(attempts=attempts, outcome=outcomes, risk_ids=found, error=errors)


def screen_with_retries(records: DataFrame, provider: Provider, max_attempts: int = 3, first_wait: float = 1.0,
                        longest_wait: float = 10.0, per_call: int = 100, parallel_calls: int | None = None) -> DataFrame:
    """Send every record to ``provider`` and give each one outcome, ``ok`` with its risk ids or ``failed`` with the last error.

    A call holds up to ``per_call`` records. Those without an answer are called
    again, ``max_attempts`` times in all, after a wait that doubles from
    ``first_wait`` up to ``longest_wait`` seconds. ``parallel_calls`` limits the
    calls at one time, to protect the provider. The records keep their columns
    when they reach the provider; ``request_id`` and ``record_number`` identify a
    record there, also when a lost executor makes Spark call again. Write the
    result before using it twice, or the calls are made twice.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be 1 or more")
    waits = [min(longest_wait, first_wait * 2 ** i) for i in range(max_attempts - 1)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), per_call):
                yield answer_records(batch.iloc[start:start + per_call], provider, max_attempts, waits)

    return (records.repartition(parallel_calls) if parallel_calls else records).mapInPandas(run, OUTCOME_TYPE)
