"""Repair the order of roles in conversations at the lowest cost.

A sound conversation is empty, or has an optional system turn and then pairs of
a user's and an assistant's turn.  Turns can be kept, given another role,
deleted or inserted; the cheapest edits are the best path through a small
automaton.  A turn, and any run of turns, is summed up by its transfer matrix:
for each state before and after it, the least cost and the edits that reach it.
Matrices multiply as min-plus products, whatever the order of the products.

Many conversations look alike, so the roles and faults of their turns are
compressed: the pair of symbols that occurs most often becomes a rule (Re-Pair),
again and again.  A rule's matrix is computed once, from those of its two
symbols, for all conversations that use it.  The edits in a matrix are ropes:
joining two takes the same time for long and short ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns by the initial of their role ("o": any other), in capitals if the text is cut off; "x" must go.
SYMBOLS = "suaoSUAOx"
#: States: nothing yet, after the system's turn, after a user's turn, after an assistant's turn.
_STATES = range(4)
_ENDS = (0, 3)
_NEXT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
_PRIME = (1 << 61) - 1
_BLANKS = " \t\n\x0b\x0c\r"


class Rope:
    """A text as a tree of its parts, with a hash that compares parts without reading them."""

    __slots__ = ("left", "right", "char", "size", "hash", "power")

    def __init__(self, char: str = "", left: Rope | None = None, right: Rope | None = None):
        self.char, self.left, self.right = char, left, right
        if left is None:
            self.size, self.hash, self.power = len(char), ord(char) if char else 0, 1_000_003 if char else 1
        else:
            self.size = left.size + right.size
            self.hash = (left.hash * right.power + right.hash) % _PRIME
            self.power = left.power * right.power % _PRIME

    def __add__(self, other: Rope) -> Rope:
        return self if not other.size else other if not self.size else Rope(left=self, right=other)

    def __str__(self) -> str:
        out, stack = [], [self]
        while stack:
            part = stack.pop()
            if part.left is None:
                out.append(part.char)
            else:
                stack += (part.right, part.left)
        return "".join(out)

    def __lt__(self, other: Rope) -> bool:
        """Compares at the first character that differs; neither may start with the other."""
        if self.hash == other.hash and self.size == other.size:
            return False
        mine, others = [self], [other]
        while True:
            a, b = mine.pop(), others.pop()
            if a.size == b.size and a.hash == b.hash:
                continue
            if a.size == 1 and b.size == 1:
                return a.char < b.char
            if a.size >= b.size:
                mine += (a.right, a.left)
                others.append(b)
            else:
                others += (b.right, b.left)
                mine.append(a)


Cell = tuple[int, Rope] | None
Matrix = list[list[Cell]]


def _better(a: Cell, b: Cell) -> Cell:
    """The cheaper cell; of equally cheap ones that whose edits come first in ASCII order."""
    if a is None or b is None:
        return a or b
    return b if b[0] < a[0] or (b[0] == a[0] and b[1] < a[1]) else a


def _product(a: Matrix, b: Matrix) -> Matrix:
    out: Matrix = [[None] * len(_STATES) for _ in _STATES]
    for i in _STATES:
        for k in _STATES:
            if a[i][k] is not None:
                for j in _STATES:
                    if b[k][j] is not None:
                        out[i][j] = _better(out[i][j], (a[i][k][0] + b[k][j][0], a[i][k][1] + b[k][j][1]))
    return out


def _insertions() -> Matrix:
    """Any number of inserted turns; no more than two are ever of use at one place."""
    free: Matrix = [[(0, Rope()) if i == j else None for j in _STATES] for i in _STATES]
    one = [row[:] for row in free]
    for (_, state), after in _NEXT.items():
        if after != 1:
            one[state][after] = (INSERT, Rope("I"))
    return _product(one, one)


def _turn(symbol: str) -> Matrix:
    """Insertions and then one turn."""
    out: Matrix = [[(DELETE, Rope("D")) if i == j else None for j in _STATES] for i in _STATES]
    if symbol != "x":
        more = TRUNCATED if symbol.isupper() else 0
        for (role, state), after in _NEXT.items():
            if role == symbol.lower():
                out[state][after] = (KEEP + more, Rope("K"))
            elif role != "s":
                out[state][after] = _better(out[state][after], (REROLE + more, Rope("R")))
    return _product(_insertions(), out)


class Grammar:
    """Rules over the symbols of turns, with the matrix of what each stands for."""

    def __init__(self) -> None:
        self.matrices = [_turn(s) for s in SYMBOLS]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, left: int, right: int) -> int:
        """The symbol that stands for two others."""
        if (left, right) not in self.rules:
            self.rules[left, right] = len(self.matrices)
            self.matrices.append(_product(self.matrices[left], self.matrices[right]))
        return self.rules[left, right]

    def compress(self, texts: list[str]) -> list[list[int]]:
        """Replace pairs that occur at least twice, and in 1 % of all places, by rules; the most frequent first."""
        line = np.array([SYMBOLS.find(c) for c in "\n".join(texts)], np.int64)
        while len(line) > 1:
            inside = (line[:-1] >= 0) & (line[1:] >= 0)
            codes, counts = np.unique((line[:-1] << 32 | line[1:])[inside], return_counts=True)
            if not len(counts) or counts.max() < max(2, len(line) / 100):
                break
            left, right = divmod(int(codes[counts.argmax()]), 1 << 32)
            at = np.flatnonzero((line[:-1] == left) & (line[1:] == right))
            if left == right:  # of places that overlap, every other one
                first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                run = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
                at = at[run % 2 == 0]
            line[at] = self.rule(left, right)
            line = np.delete(line, at + 1)
        return [part[part >= 0].tolist() for part in np.split(line, np.flatnonzero(line < 0))]

    def cheapest(self, parts: list[int]) -> tuple[int, str]:
        """Least cost and edits of a compressed conversation, whose symbols are joined two by two."""
        while len(parts) > 1:
            parts = [self.rule(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        if not parts:
            return 0, ""
        ends = _product([self.matrices[parts[0]][0]] + [[None] * len(_STATES)] * 3, _insertions())[0]
        cost, edits = _better(*(ends[state] for state in _ENDS))
        return cost, str(edits)


def cheapest_edits(conversations: list[str], grammar: Grammar | None = None) -> list[tuple[int, str]]:
    """(cost, edits) for conversations given by the symbols of their turns.

    The edits are K (keep), R (give another role), D (delete) and I (insert), in order.
    """
    grammar = grammar or Grammar()
    different = list(dict.fromkeys(conversations))
    known = dict(zip(different, map(grammar.cheapest, grammar.compress(different))))
    return [known[c] for c in conversations]


def _ordered(turns: DataFrame, *more: Column) -> DataFrame:
    """Each conversation's rows together and in order: by turn (nulls first), role and a digest of the text."""
    return (turns.repartition("who").sortWithinPartitions("who", *more, F.col("turn").asc_nulls_first(), "role", "digest"))


def _keyed(turns: DataFrame, *more: str) -> DataFrame:
    """Turns with a key of their conversation that is never null, and a digest of role and text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select(F.when(F.col("conv_id").isNull(), "").otherwise(F.concat(F.lit("="), F.col("conv_id").cast("string")))
                        .alias("who"), "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"), *more)


class _Conversation:
    """What is known of a conversation while its turns pass by."""

    def __init__(self, conv_id):
        self.conv_id, self.symbols, self.seen = conv_id, bytearray(), set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.role = None

    def add(self, turn: int | None, role: str, digest: bytes, end: str) -> None:
        role = role[:1] if role[:1] in ("s", "u", "a") else "o"
        self.illegal += self.role is not None and self.role + role not in ("su", "ua", "au")
        self.role = role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if not end:
            self.blank += 1
            role = "x"
        elif digest in self.seen:
            self.duplicate += 1
            role = "x"
        elif end not in ".!?":
            self.truncated += 1
            role = role.upper()
        self.seen.add(digest)
        self.symbols += role.encode()

    def summary(self) -> list[int]:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return [gaps, self.blank, self.duplicate, self.truncated, self.illegal]


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def audit_conversations(turns: DataFrame, together: int = 1 << 16) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    Takes (conv_id, turn, role, text); other columns are ignored.  A null role or
    text counts as empty.  Turns are in order of ``turn``, nulls first; those of
    one number in order of role and a digest of their text.  Rows without a
    conv_id form one conversation.

    Returns per conversation: conv_id; gaps (numbers missing between the first
    and the last turn); the number of turns that are blank, else duplicate (role
    and text occurred before), else truncated (the text doesn't end in ``.!?``);
    illegal (neighbours other than system-user, user-assistant and
    assistant-user, by the roles' initials); cost; and edits, a letter each:
    K keeps a turn, R makes it the user's or the assistant's (cost 1), D deletes
    it (2; blank and duplicate turns must go), I inserts an empty one (5).  A
    truncated turn that stays costs 5 more.  Of equally cheap edits, those that
    come first in ASCII order are taken.

    A conversation passes through one task as a stream, of which only a byte per
    turn and the digests of different turns are held; the edits, a letter per
    turn, are one text anyway.  Grammars are shared by conversations of
    ``together`` turns in total.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, current, who, done, held = Grammar(), None, None, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal grammar
            if len(grammar.matrices) > 100_000:
                grammar = Grammar()
            best = cheapest_edits([c.symbols.decode() for c in done], grammar)
            rows = [[*c.summary(), cost] for c, (cost, _) in zip(done, best)]
            return pa.RecordBatch.from_arrays(
                [pa.array([c.conv_id for c in done], id_type), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(6)),
                 pa.array([edits for _, edits in best], pa.string())], ["conv_id", *_COUNTS, "edits"])

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for key, conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("who", "conv_id", "turn", "role", "digest", "end"))):
                if key != who:
                    if held >= together:
                        yield flush()
                        done, held = [], 0
                    who, current = key, _Conversation(conv_id)
                    done.append(current)
                current.add(*turn)
                held += 1
        if done:
            yield flush()

    end = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    rows = _ordered(_keyed(turns).select("who", "conv_id", "turn", "role", "digest", end.alias("end")))
    return rows.mapInArrow(run, f"conv_id {_id_type(turns)}, {', '.join(f'{c} long' for c in _COUNTS)}, edits string")


def _id_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row with its audit."""
    heads = _keyed(audits.select("conv_id", F.lit(None).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                                 F.struct(*audits.columns).alias("audit")), "audit")
    rows = _keyed(turns).withColumn("audit", F.lit(None).cast(heads.schema["audit"].dataType))
    return _ordered(heads.unionByName(rows), F.col("audit").isNull()).select("audit", "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str | None, str | None]]:
    """(audit, role, text) for each repaired turn, and (audit, None, None) at the end of each conversation."""
    audit, edits, role = None, iter(""), None

    def follow(kept: str = "", text: str = "") -> Iterator[tuple[dict, str, str]]:
        """Edits up to and with that of the next turn, or all that are left."""
        nonlocal role
        for edit in edits:
            if edit != "D":
                role = kept if edit == "K" else "assistant" if role and role[0] == "u" else "user"
                yield audit, role, "" if edit == "I" else text
            if edit != "I":
                return

    for batch in batches:
        for head, *turn in zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text"))):
            if head is None:
                yield from follow(*turn)
                continue
            if audit is not None:
                yield from follow()
                yield audit, None, None
            audit, edits, role = head, iter(head["edits"]), None
    if audit is not None:
        yield from follow()
        yield audit, None, None


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, turn, role, text), with turns numbered from 0.

    ``audits`` comes from ``audit_conversations`` on the same turns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turn, size = [], 0, 0
        for audit, role, text in _repaired(batches):
            if role is None:
                turn = 0
                continue
            rows.append({"conv_id": audit["conv_id"], "turn": turn, "role": role, "text": text})
            turn, size = turn + 1, size + len(text)
            if len(rows) >= 10_000 or size > 1 << 26:
                yield pa.RecordBatch.from_pylist(rows)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return _with_audits(turns, audits).mapInArrow(run, f"conv_id {_id_type(turns)}, turn long, role string, text string")


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The audits with ``repaired_sha256``: SHA-256 of the repaired turns, each role:text, on lines of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, between = [], hashlib.sha256(), b""
        for audit, role, text in _repaired(batches):
            if role is not None:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
                continue
            rows.append(audit | {"repaired_sha256": digest.hexdigest()})
            digest, between = hashlib.sha256(), b""
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in audits.schema)
    return _with_audits(turns, audits).mapInArrow(run, f"{fields}, repaired_sha256 string")
