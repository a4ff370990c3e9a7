"""Repair of conversations by a dynamic program over grammar-compressed turns.

A good conversation is an optional system turn, then user and assistant turns in
alternation. Each turn is one sign for its role and fault, so a conversation is a
short string, and conversations share many parts of theirs. Rounds over all distinct
strings replace the commonest pairs of neighbours by new signs, as Re-Pair does.

What a sign costs depends only on the turn kept before it. Its transfer matrix has, for
each role before and after, the least cost and the edits for it. The matrix of a pair
is the min-plus product of its two signs' matrices, so each is worked out once for all
conversations. Edits are ropes: a pair of the ropes of both halves, written out
only for the one chain of edits that a conversation ends up with. Long
conversations are cut into stretches, whose matrices are multiplied likewise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqar.functions.ranking import number_rows
from aqar.session import stored

BLANKS = " \t\n\x0b\f\r"
ROUNDS = 8  # of pair replacement; what it leaves is multiplied sign by sign
STRETCH = 1024  # turns whose signs are handled as one string
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
FIRST, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation has last
NEXT = {(FIRST, "s"): SYSTEM, (FIRST, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
CLOSING = {FIRST: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to insert at the end
LEGAL = ("su", "ua", "au")

# A matrix maps a state to {state after: (cost, place of its edits in ASCII order, rope)}. All edits of a matrix have
# one sign other than I for each turn and end with it, so none begins another, and their order stands whatever follows.
Matrix = dict[int, dict[int, tuple[int, int, object]]]


def _turned(state: int) -> int:
    """The state after an inserted or re-roled turn."""
    return ASSISTANT if state == USER else USER


def sign_matrix(sign: str) -> Matrix:
    """The matrix of one turn: x must go, s, u, a or o (other role) may stay, in upper case when cut off."""
    out: Matrix = {}
    for start in range(4):
        found: dict[int, tuple[int, str]] = {}
        state = start
        for inserted in range(3):
            edits = [(state, DELETE, "D")]
            if sign != "x":
                late = CUT_OFF * sign.isupper()
                edits.append((_turned(state), REROLE + late, "R"))
                if (state, sign.lower()) in NEXT:
                    edits.append((NEXT[state, sign.lower()], late, "K"))
            for after, cost, edit in edits:
                new = cost + INSERT * inserted, "I" * inserted + edit
                found[after] = min(found.get(after, new), new)
            state = _turned(state)
        order = sorted(text for _, text in found.values())
        out[start] = {after: (cost, order.index(text), text) for after, (cost, text) in found.items()}
    return out


def product(a: Matrix, b: Matrix) -> Matrix:
    """The matrix of two stretches one after the other."""
    out: Matrix = {}
    for start, row in a.items():
        found: dict[int, tuple[int, int, int, object]] = {}
        for middle, (cost, place, rope) in row.items():
            for after, (more, then, rest) in b[middle].items():
                new = cost + more, place, then, (rope, rest)
                if after not in found or new[:3] < found[after][:3]:
                    found[after] = new
        order = sorted(x[1:3] for x in found.values())
        out[start] = {k: (x[0], order.index(x[1:3]), x[3]) for k, x in found.items()}
    return out


def written(rope: object) -> str:
    """The edits of a rope."""
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            left += part[::-1]
        else:
            out.append(part)
    return "".join(out)


@dataclass
class Grammar:
    """Rules (pair of signs, new sign) in the order in which they replace."""

    rules: list[tuple[str, str]]

    def matrices(self) -> dict[str, Matrix]:
        out = {s: sign_matrix(s) for s in "xsuaoSUAO"}
        for pair, sign in self.rules:
            out[sign] = product(out[pair[0]], out[pair[1]])
        return out

    def shortened(self, signs: Column) -> Column:
        for pair, sign in self.rules:
            signs = F.replace(signs, F.lit(pair), F.lit(sign))
        return signs


def common_pairs(strings: DataFrame, rounds: int = ROUNDS) -> Grammar:
    """Rules for the commonest neighbours in the column ``signs``; each round takes several pairs that share no sign."""
    grammar = Grammar([])
    for _ in range(rounds):
        short = strings.select(grammar.shortened(F.col("signs")).alias("s")).filter("length(s) > 1")
        pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("s") - 1), lambda i: F.substring("s", i, 2)))
        counts = short.select(pair.alias("pair")).groupBy("pair").count().filter("count > 1")
        taken: set[str] = set()
        for r in counts.orderBy(F.desc("count"), "pair").limit(32).collect():
            if not taken & set(r["pair"]):
                taken |= set(r["pair"])
                grammar.rules.append((r["pair"], chr(256 + len(grammar.rules))))
        if not taken:
            break
    return grammar


ENTRIES = "array<struct<start:int,after:int,cost:long,place:int,edits:string>>"


def _with_matrices(strings: DataFrame) -> DataFrame:
    """``signs`` and the matrix of each, as ENTRIES."""
    grammar = common_pairs(strings)
    shipped = strings.sparkSession.sparkContext.broadcast(grammar.matrices())

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shipped.value
        for b in batches:
            rows = []
            for short in b["short"]:
                whole = known[short[0]]
                for sign in short[1:]:
                    whole = product(whole, known[sign])
                rows.append([(p, q, cost, place, written(rope)) for p, row in whole.items()
                             for q, (cost, place, rope) in row.items()])
            yield pd.DataFrame({"signs": b["signs"], "matrix": rows})

    return strings.select("signs", grammar.shortened(F.col("signs")).alias("short")).mapInPandas(
        multiply, f"signs string, matrix {ENTRIES}")


REPAIRS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Puts the stretches of each conversation together; they come in order."""

    def finished() -> tuple:
        cost, _, after = min((cost + INSERT * CLOSING[q], place, q) for q, (cost, place, _) in now.items())
        return (conv, max(0, high - low + 1 - turns) if turns else 0, *faults, illegal, cost,
                written(now[after][2]) + "I" * CLOSING[after])

    conv = None
    for b in batches:
        out = []
        for r in b.itertuples(index=False):
            matrix: Matrix = {}
            for e in r.matrix:
                matrix.setdefault(e["start"], {})[e["after"]] = e["cost"], e["place"], e["edits"]
            inside = sum(r.roles[i:i + 2] not in LEGAL for i in range(len(r.roles) - 1))
            known = [int(t) for t in r.turns]
            if r.conv_id != conv:
                if conv is not None:
                    out.append(finished())
                conv, now, faults, illegal = r.conv_id, matrix[FIRST], [r.blank, r.duplicate, r.truncated], inside
                turns, low, high = len(known), known[0] if known else 0, known[-1] if known else 0
            else:
                now = product({FIRST: now}, matrix)[FIRST]
                faults = [x + y for x, y in zip(faults, (r.blank, r.duplicate, r.truncated))]
                illegal += inside + (role + r.roles[0] not in LEGAL)
                if known:
                    low, turns = low if turns else known[0], turns + len(known) - (turns > 0 and high == known[0])
                    high = known[-1]
            role = r.roles[-1]
        yield pd.DataFrame(out, columns=REPAIRS.replace(" long", "").replace(" string", "").split(", "))
    if conv is not None:
        yield pd.DataFrame([finished()], columns=REPAIRS.replace(" long", "").replace(" string", "").split(", "))


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns without NULLs in role and text, with ``digest``, which puts turns of one number in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


ORDER = ["conv_id", "turn", "role", "digest"]  # NULL comes first


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text), with its faults and cheapest edits.

    gaps: turn numbers missing between the smallest and largest. blank, duplicate, truncated: turns by their first fault,
    that is without text, with the role and text of an earlier turn, or without a closing mark. illegal: neighbours
    whose roles can't follow one another. audit: for each turn K (keep), R (other role) or D (delete), with I for turns
    inserted between them; of equal costs the first in ASCII order.

    Turns are taken by number, NULL first; equal numbers by role and text. NULL roles and texts count as empty. Rows without
    conv_id take no part. Other columns are not read.
    """
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    first = F.left("role", F.lit(1))
    keys = _ordered(turns).select("conv_id", "turn", "role", "digest", F.when(first.isin("s", "u", "a"), first).otherwise("o").alias("r"),
                                  (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("open"))
    placed = number_rows(keys, ORDER, rank="at")
    earliest = stored(placed.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new")), "new-turns")
    marked = placed.join(earliest, "at", "left").select(
        "conv_id", "turn", "at", "r", "blank", (~F.col("blank") & F.col("new").isNull()).alias("duplicate"), "open")
    cut_off = F.col("open") & ~F.col("duplicate")
    sign = F.when(F.col("blank") | F.col("duplicate"), "x").when(cut_off, F.upper("r")).otherwise(F.col("r"))
    parts = marked.groupBy("conv_id", F.floor(F.col("at") / STRETCH).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("at", "r", sign.alias("sign")))).alias("all"), F.sort_array(F.collect_set("turn")).alias("turns"),
        *[F.sum(x.cast("long")).alias(n) for n, x in (("blank", F.col("blank")), ("duplicate", F.col("duplicate")), ("truncated", cut_off))])
    parts = stored(parts.withColumns({"signs": F.array_join("all.sign", ""), "roles": F.array_join("all.r", "")}).drop("all"), "stretches")
    strings = stored(parts.select("signs").distinct(), "signs")
    return (parts.join(_with_matrices(strings), "signs").drop("signs").repartition("conv_id")
            .sortWithinPartitions("conv_id", "part").mapInPandas(_repairs, REPAIRS))


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Applies edits to turns; a row with the audit comes before the turns of each conversation."""
    state = place = at = 0
    audit = conv = ""
    for b in batches:
        out = []

        def add(role: str, text: str) -> None:
            nonlocal place
            out.append((conv, place, role, text))
            place += 1

        def insert() -> None:
            nonlocal at, state
            while audit[at:at + 1] == "I":
                state, at = _turned(state), at + 1
                add("user" if state == USER else "assistant", "")

        for r in b.itertuples(index=False):
            if r.audit is not None:
                conv, audit, state, place, at = r.conv_id, r.audit, FIRST, 0, 0
            else:
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = NEXT[state, r.role[0]]
                    add(r.role, r.text)
                elif edit == "R":
                    state = _turned(state)
                    add("user" if state == USER else "assistant", r.text)
            insert()
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of the turns after the edits that ``find_repairs`` gave for them.

    The rows of a conversation follow one another, in order, within one partition. One task streams a conversation,
    however long it is.
    """
    rows = _ordered(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text", F.lit(None).cast("string").alias("audit"))
    audits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                            F.lit(None).cast("binary").alias("digest"), F.lit("").alias("text"), "audit")
    return (rows.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER[1:])
            .select("conv_id", "role", "text", "audit").mapInPandas(_edited, "conv_id long, place long, role string, text string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and ``sha256`` of ``role:text`` of its turns, one a line, for rows as ``repaired_turns`` gives them."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv = running = None
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                if r.conv_id != conv:
                    if conv is not None:
                        out.append((conv, running.hexdigest()))
                    conv, running = r.conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{r.role}:{r.text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(out, columns=["conv_id", "sha256"])
        if conv is not None:
            yield pd.DataFrame([(conv, running.hexdigest())], columns=["conv_id", "sha256"])

    return repaired.mapInPandas(digest, "conv_id long, sha256 string")
