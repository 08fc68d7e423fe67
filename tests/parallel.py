"""Run parametrized test cases concurrently, since a single Spark job on small data leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` with the parameters of each selected test that uses the calling module-scoped fixture.

    Yields a function that blocks until the given case completes, then returns its result or raises its exception.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures.pop(frozenset(case.items())).result()
    pool.shutdown(cancel_futures=True)
