"""What a worker keeps of strings it has encoded before."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from weakref import WeakValueDictionary

import pyarrow as pa
from pyspark import TaskContext

# Strings in each of the two generations that a worker remembers; about 200 bytes each.
GENERATION = 400_000

# Every memory of this worker, and the stage that last used them.
_memories, _stage = WeakValueDictionary(), None


class Remembered(dict):
    """Values by key; what isn't asked for while a whole generation fills up is forgotten."""

    def __init__(self, most: int = GENERATION):
        super().__init__()
        self.most, self.older = most, {}
        _memories[id(self)] = self

    def hold(self, keys: set, learn: Callable[[list], Iterable]) -> None:
        """Have all ``keys`` at hand; ``learn`` gives the values of those that are not known."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        missing = keys.difference(self)
        again = missing.intersection(self.older)
        self.update((k, self.older[k]) for k in again)
        if new := list(missing - again):
            self.update(zip(new, learn(new)))

    def forget(self) -> None:
        self.clear()
        self.older = {}


def forget_other_stages() -> None:
    """Give back what earlier stages left in this worker, which lives on between stages."""
    global _stage
    if (now := TaskContext.get().stageId()) != _stage:
        _stage = now
        for memory in list(_memories.values()):
            memory.forget()
        pa.default_memory_pool().release_unused()
