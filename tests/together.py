"""Run parametrized test cases concurrently, since a single small job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, check_fn: Callable
) -> Iterator[dict[object, Future]]:
    """Submit a check for each selected test that uses the calling fixture.

    Yields a dict of futures keyed by test parameter. Use with ``yield from`` in a fixture.
    """
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(check_fn, case)
        for test in selected_tests
        for case in test.callspec.params.values()
    }
    pool.shutdown(cancel_futures=True)
