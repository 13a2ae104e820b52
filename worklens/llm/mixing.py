"""Mix documents of overlapping sources so that each source gives its share of words.

Documents that belong to the same sources form one pattern. Words flow from patterns to
the sources they belong to, up to each source's quota, and using a pattern again costs
more with every repetition; the cheapest flow therefore repeats nothing that fresh words
of another pattern could replace. Each pattern's flow is then taken from its documents in
a seeded order. Only the totals of the patterns reach the driver: there are as many as ways
in which sources overlap, however many documents there are.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a stretch of a pattern's seeded order, on average, and the most stretches there are.
STRETCH, STRETCHES = 100_000, 1 << 20
#: Sets of sources that the driver plans for; more are refused.
PATTERNS = 100_000

Pattern = tuple[str | None, ...]


def source_targets(sizes: dict[str | None, int], words: float, weights: Sequence[int], repeats: int) -> dict[str | None, float]:
    """How many of ``words`` each source should give, shared by weight.

    Sources take the repeating ``weights`` in the order of their names, a missing name last.
    None is asked for more than ``repeats`` times its size; the others share what that leaves.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets, left, active = {}, words, names
    while active:
        whole = sum(weight[s] for s in active)
        full = [s for s in active if left * weight[s] / whole > repeats * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / whole for s in active}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left = max(0.0, left - sum(repeats * sizes[s] for s in full))
        active = [s for s in active if s not in targets]
    return targets


def route_words(capacity: dict[Pattern, int], quotas: dict[str | None, int], repeats: int) -> dict[Pattern, dict[str | None, int]]:
    """Words that each pattern gives to each of its sources: a largest flow, and of these a cheapest.

    The cost lies in the repetition alone, so the cheapest path with room left is always one
    from a pattern repeated least. Paths may take words back from a source
    whose other patterns can replace them.
    """
    flow = {p: dict.fromkeys(p, 0) for p in capacity}
    givers: dict[str | None, list[Pattern]] = {s: [] for s in quotas}
    for pattern in capacity:
        for source in flow[pattern]:
            givers[source].append(pattern)
    room = dict(quotas)

    def path(start: Pattern) -> list[tuple[Pattern, str | None]] | None:
        """Steps (pattern, source it gives more to) that end at a source with room."""
        came: dict[Pattern, tuple[Pattern, str | None] | None] = {start: None}
        seen, waiting = set(), deque([start])
        while waiting:
            pattern = waiting.popleft()
            for source in flow[pattern]:
                if source in seen:
                    continue
                seen.add(source)
                if room[source] > 0:
                    steps = [(pattern, source)]
                    while came[steps[-1][0]]:
                        steps.append(came[steps[-1][0]])
                    return steps[::-1]
                for other in givers[source]:
                    if other not in came and flow[other][source] > 0:
                        came[other] = (pattern, source)
                        waiting.append(other)
        return None

    for _ in range(repeats):
        for pattern in capacity:
            left = capacity[pattern]
            while left > 0 and (steps := path(pattern)):
                # The source of one step loses to it what the pattern of the next step gave.
                taken = [flow[steps[k + 1][0]][source] for k, (_, source) in enumerate(steps[:-1])]
                moved = min(left, room[steps[-1][1]], *taken)
                for k, (giver, source) in enumerate(steps):
                    flow[giver][source] += moved
                    if k + 1 < len(steps):
                        flow[steps[k + 1][0]][source] -= moved
                room[steps[-1][1]] -= moved
                left -= moved
    return flow


def _with_start(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` (doc_id, pattern, size) with the words ``before`` each row in its pattern's seeded order.

    The order is cut into stretches, so that the rows of one pattern are added up in many tasks.
    """
    count = min(docs.count() // STRETCH + 1, STRETCHES)
    dealt = docs.withColumn("place", F.xxhash64(F.lit(seed), "doc_id")).withColumn("stretch", F.floor((F.col("place") / 2.0**64 + 0.5) * count))
    sizes = dealt.groupBy("pattern", "stretch").agg(F.sum("size").alias("whole"))
    earlier = Window.partitionBy("pattern").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("pattern", "stretch", F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("pattern", "stretch").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    started = dealt.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return started.join(offsets, ["pattern", "stretch"]).withColumn("before", F.col("offset") + F.col("within"))


def mix_sources(
    docs: DataFrame, sources: Column, weights: Sequence[int] = (3, 1, 2), percent: int = 150, repeats: int = 2, seed: int = 7
) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, text).

    ``sources`` is the array of the sources a row belongs to; a missing name is a source like
    any other, and rows with an empty or missing array give nothing. Returns ``doc_id``, ``size`` (its words),
    ``sources`` and ``taken``, an array of ``source``, ``source_size``, ``target`` and ``words`` for each of
    them. Words of repetitions count again. A source gets its target to the word as far as its patterns
    have that many: at a border of the seeded order a document gives a part of its words. Null
    and blank texts have no words and give none. Equal rows are documents of their own.
    """
    pattern = F.coalesce(F.array_sort(F.array_distinct(sources)), F.array().cast("array<string>"))
    sized = docs.select("doc_id", pattern.alias("pattern"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sized = saved(sized, "mixing")
    totals = sized.groupBy("pattern").agg(F.sum("size").alias("size")).orderBy("pattern").limit(PATTERNS + 1).collect()
    if len(totals) > PATTERNS:
        raise ValueError(f"the documents belong to more than {PATTERNS} different sets of sources")
    capacity = {tuple(r["pattern"]): r["size"] for r in totals}
    sizes = {s: sum(n for p, n in capacity.items() if s in p) for s in {s for p in capacity for s in p}}
    targets = source_targets(sizes, sum(capacity.values()) * percent / 100, weights, repeats)
    flow = route_words(capacity, {s: round(t) for s, t in targets.items()}, repeats)

    routes = []
    for pattern, given in flow.items():
        end, parts = 0, []
        for source in pattern:
            parts.append((source, sizes[source], targets[source], end, end + given[source]))
            end += given[source]
        routes.append((list(pattern), capacity[pattern], parts))
    part = "struct<source: string, source_size: bigint, target: double, first: bigint, last: bigint>"
    table = docs.sparkSession.createDataFrame(routes, f"pattern array<string>, whole bigint, parts array<{part}>")

    def words(part: Column) -> Column:
        """Words of the row that lie in a part, in the first use of its pattern and in each repetition."""
        begins = [F.col("before") + F.lit(k) * F.col("whole") for k in range(repeats)]
        shared = [F.greatest(F.least(part["last"], b + F.col("size")) - F.greatest(part["first"], b), F.lit(0)) for b in begins]
        return sum(shared[1:], shared[0])

    placed = _with_start(sized, seed).join(F.broadcast(table), "pattern")
    taken = F.transform("parts", lambda p: F.struct(p["source"].alias("source"), p["source_size"].alias("source_size"), p["target"].alias("target"), words(p).alias("words")))
    return placed.select("doc_id", "size", F.col("pattern").alias("sources"), taken.alias("taken"))
