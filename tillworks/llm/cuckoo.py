"""A cuckoo filter over 64-bit keys (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from array import array
from collections.abc import Sequence

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_EMPTY_SLOT = 0


class CuckooFilter:
    """A cuckoo filter that stores each 16-bit fingerprint in one of two buckets.

    The false positive rate is about 1 in 8,000. If an insert fails, the filter is ``overflowed``
    and reports every key as possibly present, avoiding false negatives, until it is rebuilt from
    its keys.
    """

    def __init__(self, data: bytes):
        self._slots = array("H", data)

    @classmethod
    def empty(cls, capacity: int) -> "CuckooFilter":
        num_buckets = 1 << (max(capacity - 1, 0) // _SLOTS_PER_BUCKET).bit_length()
        return cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))

    @classmethod
    def holding(cls, keys: Sequence[int]) -> "CuckooFilter":
        """Build a filter from distinct keys, with capacity for at least twice as many."""
        capacity = 2 * len(keys)
        while True:
            cuckoo_filter = cls.empty(capacity)
            for key in keys:
                cuckoo_filter.add(key)
            if not cuckoo_filter.overflowed:
                return cuckoo_filter
            capacity *= 2

    @property
    def overflowed(self) -> bool:
        return not self._slots

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, key: int) -> bool:
        if self.overflowed:
            return True
        fingerprint, *buckets = self._locate(key)
        return any(
            fingerprint
            in self._slots[b * _SLOTS_PER_BUCKET : (b + 1) * _SLOTS_PER_BUCKET]
            for b in buckets
        )

    def add(self, key: int) -> None:
        """Insert the key's fingerprint, evicting others to their alternate buckets if needed."""
        if self.overflowed:
            return
        fingerprint, primary, bucket = self._locate(key)
        if self._exchange(primary, _EMPTY_SLOT, fingerprint):
            return
        for kick in range(_MAX_KICKS):
            if self._exchange(bucket, _EMPTY_SLOT, fingerprint):
                return
            slot = bucket * _SLOTS_PER_BUCKET + (fingerprint + kick) % _SLOTS_PER_BUCKET
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        self._slots = array("H")

    def remove(self, key: int) -> None:
        """Remove a previously added key. Removing any other key can cause false negatives."""
        if not self.overflowed:
            fingerprint, primary, alternate = self._locate(key)
            if not (
                self._exchange(primary, fingerprint, _EMPTY_SLOT)
                or self._exchange(alternate, fingerprint, _EMPTY_SLOT)
            ):
                raise KeyError(key)

    def _locate(self, key: int) -> tuple[int, int, int]:
        fingerprint = key % 0xFFFF + 1
        bucket = (key >> 16) % (len(self._slots) // _SLOTS_PER_BUCKET)
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) % (
            len(self._slots) // _SLOTS_PER_BUCKET
        )

    def _exchange(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * _SLOTS_PER_BUCKET, (bucket + 1) * _SLOTS_PER_BUCKET):
            if self._slots[slot] == old:
                self._slots[slot] = new
                return True
        return False
