"""The cached list index that streaming jobs screen against."""

from __future__ import annotations

from pyspark.sql import DataFrame

from namesieve.operators.entities import get_listed_keys
from namesieve.operators.similarity_join import CachedListIndex, checkpoint_listed
from namesieve.sources.entity_table import EntityTable


class CurrentList:
    """Caches the entities' match keys and their index across micro-batches.

    For an ``EntityTable``, the cache is refreshed whenever the table changes, so a running
    stream picks up each new list version. A DataFrame is treated as static.
    """

    def __init__(self, entities: EntityTable | DataFrame) -> None:
        self._entities = entities
        self._keys: CachedListIndex | None = None
        self._prepared_at: int | None = None

    def keys(self) -> CachedListIndex:
        """Return the list index for the next micro-batch's similarity join, refreshing it if stale."""
        is_table = isinstance(self._entities, EntityTable)
        last_commit = self._entities.last_commit() if is_table else None
        if self._keys is None or last_commit != self._prepared_at:
            sized_keys = checkpoint_listed(
                get_listed_keys(self._entities.read() if is_table else self._entities)
            )
            self._keys, self._prepared_at = (
                CachedListIndex(**vars(sized_keys)),
                last_commit,
            )
        return self._keys
