"""Assign rows to shards using a Maglev-style consistent hashing lookup table.

Each shard has its own permutation of the slots in a prime-sized table, and shards claim their next
free slot in round-robin order. Slot counts differ by at most one between shards, and adding or
removing a shard moves few rows other than its own. Assignment uses only built-in Spark functions,
with one lookup per row in the broadcast table and no shuffle.
"""

import hashlib
import math
from collections.abc import Iterable
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARDS = range(64)
TABLE_SLOTS = 65_537
# Caps the broadcast size while still allowing 100 slots per shard for 100,000 shards.
MAX_TABLE_SLOTS = 10_000_019


def build_lookup_table(
    shards: Iterable[int], num_slots: int = TABLE_SLOTS
) -> list[int]:
    """Build the slot-to-shard mapping. The result does not depend on the order of ``shards``."""
    shards = sorted(set(shards))
    is_prime = num_slots > 1 and all(
        num_slots % d for d in range(2, math.isqrt(num_slots) + 1)
    )
    if not is_prime or not 0 < len(shards) <= num_slots <= MAX_TABLE_SLOTS:
        raise ValueError(
            f"need a shard, and a prime of slots from one each to {MAX_TABLE_SLOTS}"
        )
    cursors, strides = {}, {}
    for shard in shards:
        digest = hashlib.sha256(f"shard {shard}".encode()).digest()
        cursors[shard] = int.from_bytes(digest[:8]) % num_slots
        # The table size is prime, so every stride visits all slots.
        strides[shard] = int.from_bytes(digest[8:16]) % (num_slots - 1) + 1
    table = [None] * num_slots
    for shard in islice(cycle(shards), num_slots):
        slot = cursors[shard]
        while table[slot] is not None:
            slot = (slot + strides[shard]) % num_slots
        table[slot], cursors[shard] = shard, slot
    return table


def assign_shards(
    df: DataFrame,
    shards: Iterable[int] = SHARDS,
    num_slots: int = TABLE_SLOTS,
    key: str = "doc_id",
) -> DataFrame:
    """Add a ``shard`` column that depends only on the row's key and the lookup table.

    All rows and columns are kept, but an existing ``shard`` column is replaced. Equal keys,
    including nulls, map to the same shard. Text is not read. Empty input produces an empty result.
    """
    owners = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, num_slots)))), ","
    ).cast("array<int>")
    lookup = df.sparkSession.range(1).select(
        F.posexplode(owners).alias("slot", "owner")
    )
    slot = F.pmod(F.xxhash64(df[key].cast("string")), F.lit(num_slots)).cast("int")
    joined = df.join(F.broadcast(lookup), slot == lookup["slot"])
    return joined.withColumn("shard", lookup["owner"]).drop(
        lookup["slot"], lookup["owner"]
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet files partitioned by shard, splitting large shards across multiple tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
