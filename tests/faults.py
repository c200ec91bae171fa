"""Fault injection that simulates a node failure at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from viewtrail.sources.store import Store


@contextmanager
def stopped_at(
    method_name: str, table_name: str, after: bool = False
) -> Iterator[None]:
    """Inject a failure when a store method writes a table, and expect the block to raise it.

    The failure occurs just before the write, or just after it if ``after`` is true.
    """
    original_method = getattr(Store, method_name)

    def inject_failure(
        store: Store, name: str, *args: object, **kwargs: object
    ) -> object:
        if name != table_name:
            return original_method(store, name, *args, **kwargs)
        if after:
            original_method(store, name, *args, **kwargs)
        raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(Store, method_name, inject_failure)
        yield
