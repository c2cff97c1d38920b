"""Cheapest repair of conversations: an optional system turn, then user and assistant in turn, with an answer at the end.

Each turn is kept, given another role or deleted, and empty turns may be inserted.  The turns of a conversation pass by
in order.  For each state that a repaired conversation can be in, one survivor is remembered: its cost and, in a tree of
backpointers that all survivors share, its edits.  Branches without survivors are dropped by counting references.  As soon
as all survivors descend from one node, the edits up to it are final and leave the tree, so memory follows the undecided
edits, not the conversation.  Of equally cheap repairs the one whose edits come first in ASCII order wins.

Planning needs no texts: one narrow job finds the faults and plans the edits, and one pass over the texts applies them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.session import scratch_path

SPACE = r"[\x20\x09-\x0D]"
ROLES = {"u": "user", "a": "assistant"}
#: What may follow: from each state, the states that a turn of a role leads to.  "" is the beginning, "a" and "" may end.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = ("", "a")
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
#: Undecided edits that are copied for each survivor beyond this length, as one byte for each edit.
MOST_NODES = 10_000


class Node:
    """Edits that follow those of ``parent``; ``children`` are the nodes that go on from here."""

    __slots__ = ("parent", "edits", "children", "held")

    def __init__(self, parent: Node | None, edits: bytes, held: bool = False):
        self.parent, self.edits, self.held = parent, edits, held
        self.children: set[Node] = set()
        if parent:
            parent.children.add(self)

    def release(self) -> int:
        """Drop this node and those before it that nothing else goes on from; returns how many went."""
        node, gone = self, 0
        self.held = False
        while node and not node.children and not node.held:
            parent, gone = node.parent, gone + 1
            if parent:
                parent.children.discard(node)
            node = parent
        return gone

    def path(self) -> bytes:
        """All edits from the root to here."""
        parts, node = [], self
        while node:
            parts.append(node.edits)
            node = node.parent
        return b"".join(reversed(parts))


class Repair:
    """Finds the cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.root = Node(None, b"", held=True)
        self.nodes = 1
        self.final = bytearray()
        #: By state: cost, place in the order of all survivors' edits, and last node.
        self.survivors: dict[str, tuple[int, int, Node]] = {"": (0, 0, self.root)}

    @staticmethod
    def _inserted(state: str, cost: int) -> Iterator[tuple[str, int, bytes]]:
        """The states within reach by inserting up to two turns, which is as many as can ever pay."""
        edits = b""
        yield state, cost, edits
        for _ in range(2):
            state = "a" if state == "u" else "u"
            cost, edits = cost + INSERT, edits + b"I"
            yield state, cost, edits

    def add(self, initial: str, deleted: bool, truncated: bool) -> None:
        """Go on by one turn whose role begins with ``initial``; one that must be ``deleted`` isn't kept."""
        best: dict[str, tuple[int, int, bytes, Node]] = {}

        def offer(state: str, cost: int, rank: int, edits: bytes, node: Node) -> None:
            # Every survivor has the same number of turns behind it, so none of their edits begin with all of another's,
            # and their order, ``rank``, decides between continuations of different survivors.
            if state not in best or (cost, rank, edits) < best[state][:3]:
                best[state] = cost, rank, edits, node

        for start, (paid, rank, node) in self.survivors.items():
            # Insertions next to a deletion come behind it, which is first in ASCII order.
            offer(start, paid + DELETE, rank, b"D", node)
            if deleted:
                continue
            for state, cost, edits in self._inserted(start, paid + TRUNCATED * truncated):
                if initial in NEXT[state]:
                    offer(NEXT[state][initial], cost, rank, edits + b"K", node)
                for role in ROLES:
                    if role in NEXT[state]:
                        offer(role, cost + RENAME, rank, edits + b"R", node)
        # After an answer anything may follow but a system turn, and that costs no more than its deletion.
        cheapest = best.get("a", (1 << 62,))[0]
        kept = {state: x for state, x in best.items() if not (state == "" and x[0] > cheapest + DELETE
                                                              or state == "s" and x[0] > cheapest
                                                              or state == "u" and x[0] > cheapest + INSERT)}
        if "u" in kept and "a" in kept and kept["a"][0] > kept["u"][0] + INSERT:
            del kept["a"]
        order = sorted(kept, key=lambda state: kept[state][1:3])
        before = [node for _, _, node in self.survivors.values()]
        self.survivors = {state: (kept[state][0], place, Node(kept[state][3], kept[state][2], held=True))
                          for place, state in enumerate(order)}
        self.nodes += len(order)
        for node in before:
            self.nodes -= node.release()
        self._settle()

    def _settle(self) -> None:
        """Move the edits that all survivors share out of the tree."""
        root = self.root
        while len(root.children) == 1 and not root.held:
            self.final += root.edits
            root = next(iter(root.children))
            root.parent = None
            self.nodes -= 1
        self.root = root
        if self.nodes > MOST_NODES:
            # Survivors that never meet keep their edits as text instead of nodes.
            self.root = Node(None, b"")
            self.survivors = {state: (cost, rank, Node(self.root, node.path(), held=True))
                              for state, (cost, rank, node) in self.survivors.items()}
            self.nodes = 1 + len(self.survivors)

    def end(self) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        ends = [(cost, node.path() + edits) for start, (paid, _, node) in self.survivors.items()
                for state, cost, edits in self._inserted(start, paid) if state in ENDS]
        cost, edits = min(ends)
        return cost, (bytes(self.final) + edits).decode()


def _left_join(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """A left join in which nulls are equal; the keys come from the left."""
    other = b.withColumnsRenamed({k: f"_{k}" for k in keys})
    return a.join(other, reduce(Column.__and__, [a[k].eqNullSafe(other[f"_{k}"]) for k in keys]), "left").drop(
        *(f"_{k}" for k in keys))


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, bool, dict]]:
    """Rows of sorted batches with their conversation and whether it begins."""
    last, begun = None, False
    for batch in batches:
        for row in batch.to_pylist():
            yield row["conv_id"], not begun or row["conv_id"] != last, row
            last, begun = row["conv_id"], True


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation its faults and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns stand in order of
    ``turn``, nulls first; a null role or text counts as empty.  ``blank`` turns have no text, ``duplicate`` ones repeat
    role and text of an earlier one, and ``truncated`` ones don't end in a full stop, question or exclamation mark; a
    turn counts under the first of these.  ``gaps`` are missing turn numbers, ``illegal`` neighbours that may
    not follow each other.  ``edits`` has a letter for each edit: K keep, R give another role, D delete, I insert.

    All turns of one conversation pass through one task, narrowed to a few bytes each, which holds the undecided edits only.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.sha2(text, 256).alias("digest"),
                          (~text.rlike(f"[^{SPACE[1:]}")).alias("blank"),
                          (~text.rlike(rf"[.!?]{SPACE}*\z")).alias("truncated"))
    # Repeated texts are few and summed up before they are shuffled, so a text that fills a conversation is no burden.
    repeated = narrow.groupBy("conv_id", "role", "digest").agg(
        F.min("turn").alias("first"), F.max(F.col("turn").isNull()).alias("before_all"), F.count("*").alias("n")).where("n > 1")
    # Equal turns of one number stand side by side and are told apart on the way.
    known = _left_join(narrow, repeated, ["conv_id", "role", "digest"]).select(
        *narrow.columns, F.coalesce(F.col("turn").isNotNull() & (F.col("before_all") | (F.col("first") < F.col("turn"))),
                                    F.lit(False)).alias("repeated"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        now: dict = {}
        last: tuple = ()
        numbers: tuple[int, int, int] | None = None  # first, last and how many
        repair = Repair()

        def finish() -> None:
            if now:
                now["gaps"] = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
                now["cost"], now["edits"] = repair.end()
                done.append(now)

        for conv_id, begins, row in _by_conversation(batches):
            turn, role, initial = row["turn"], row["role"], row["role"][:1]
            if begins:
                finish()
                now = {"conv_id": conv_id, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
                last, numbers, repair = (), None, Repair()
                if len(done) >= 1000:
                    yield pa.RecordBatch.from_pylist(done, PLAN)
                    done = []
            elif last[1][:1] + initial not in ("su", "ua", "au"):
                now["illegal"] += 1
            if turn is not None:
                numbers = (numbers[0], turn, numbers[2] + (turn != numbers[1])) if numbers else (turn, turn, 1)
            own = turn, role, row["digest"]
            fault = ("blank" if row["blank"] else "duplicate" if row["repeated"] or own == last
                     else "truncated" if row["truncated"] else None)
            if fault:
                now[fault] += 1
            repair.add(initial, fault in ("blank", "duplicate"), fault == "truncated")
            last = own
        finish()
        yield pa.RecordBatch.from_pylist(done, PLAN)

    return known.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").mapInArrow(plan, PLAN_DDL)


PLAN = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("edits", pa.string())])
PLAN_DDL = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"
TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    ``plans`` are those that :func:`plan_repairs` made of the same turns.  The turns of a conversation come out together and
    in order.  Each text is shuffled once and forgotten when it has passed.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit("")).alias("role")
    rows = turns.select("conv_id", F.lit(1).alias("kind"), "turn", role, F.sha2(text, 256).alias("digest"), text.alias("text"))
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.lit("").alias("digest"), F.col("edits").alias("text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, place = "", 0, "", 0
        out: list[dict] = []

        def put(conv_id: int | None, role: str, text: str) -> None:
            nonlocal place, state
            out.append({"conv_id": conv_id, "place": place, "role": role, "text": text})
            place, state = place + 1, role[:1]

        def insert(conv_id: int | None) -> None:
            nonlocal at
            while at < len(edits) and edits[at] == "I":
                put(conv_id, ROLES["a" if state == "u" else "u"], "")
                at += 1

        size = 0
        for conv_id, begins, row in _by_conversation(batches):
            if begins:
                edits, at, state, place = row["text"], 0, "", 0
                insert(conv_id)
                continue
            edit, at = edits[at], at + 1
            if edit == "K":
                put(conv_id, row["role"], row["text"])
            elif edit == "R":
                put(conv_id, ROLES["a" if state == "u" else "u"], row["text"])
            insert(conv_id)
            size += len(row["text"])
            if size > 4_000_000 or len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, TURNS)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, TURNS)

    return edits.unionByName(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", "kind", "turn", "role", "digest").mapInArrow(repair, "conv_id long, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, for turns in the order in which :func:`apply_repairs` gives them."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        now, known = sha256(), None
        for conv_id, begins, row in _by_conversation(batches):
            if begins:
                done += [known | {"sha256": now.hexdigest()}] if known else []
                now, known = sha256(), {"conv_id": conv_id}
            else:
                now.update(b"\n")
            now.update(f"{row['role']}:{row['text']}".encode())
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        done += [known | {"sha256": now.hexdigest()}] if known else []
        yield pa.RecordBatch.from_pylist(done, schema)

    return repaired.mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: faults, cost and edits of its repair, and a digest of the result.

    Conversations without turns have zeros, no edits and the digest of an empty text.
    """
    spark, path = turns.sparkSession, scratch_path(turns.sparkSession, "repair-plans")
    plan_repairs(turns).write.parquet(path)
    plans = spark.read.parquet(path)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    digests = conversation_digests(apply_repairs(turns, plans))
    all_ids = conversations.select("conv_id").distinct()
    return (_left_join(_left_join(all_ids, plans, ["conv_id"]), digests, ["conv_id"])
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
                    F.coalesce("edits", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
