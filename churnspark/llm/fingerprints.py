"""Document fingerprints that can be subtracted: invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each distinct paragraph's digest is added to three cells of a table, one in each of its thirds. When one version's
table is subtracted from another's, their common paragraphs cancel. A cell left with a single digest gives it away,
and taking that digest out of its other cells uncovers more. If this peeling stalls, the versions differ by too
much for the table, and larger ones are tried. A paragraph is a line that has a word, without its outer spaces.

Everything happens inside a row, in SQL functions. Tables list only their occupied cells, and are summed by
sorting, so a text of n paragraphs costs n log n steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.llm.columns import (
    WORD_PATTERN,
    PassthroughColumns,
    bind_once,
    null_to_empty,
)

# Cells in each third of a fingerprint. It nearly always resolves 20 differing paragraphs.
IBLT_WIDTH = 16

_NUM_SUBTABLES = 3
_RETRY_WIDTHS = [IBLT_WIDTH * 4**attempt for attempt in range(1, 13)]
_PEELING_PASSES = 24
_FINGERPRINT_PREFIX = f"iblt{IBLT_WIDTH}:"
_CELL_SCHEMA = "struct<cell:int,count:int,digests:bigint,checks:int>"
_PEELING_STATE_SCHEMA = f"struct<cells:array<{_CELL_SCHEMA}>,removed:array<bigint>,added:array<bigint>,stalled:boolean>"
_DIFFERENCE_SCHEMA = "struct<removed:array<bigint>,added:array<bigint>,n_cells:int>"


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a string of at most about 1.5 kB that depends only on the text's set of paragraphs.

    Null, empty and blank texts share the fingerprint without cells.
    """
    carried = PassthroughColumns(docs)
    fingerprint = _encode_fingerprint(
        _build_iblt(paragraph_digests(carried["text"]), F.lit(IBLT_WIDTH))
    )
    return carried.restore(
        carried.rows.withColumn("fingerprint", fingerprint), ["fingerprint"]
    )


def fingerprint_difference(old: Column, new: Column) -> Column:
    """From two stored fingerprints alone: the ``removed`` and ``added`` digests, or null if they differ too much."""
    return _peel_iblt(
        _subtract_iblt(_decode_fingerprint(old), _decode_fingerprint(new)),
        F.lit(IBLT_WIDTH),
    )


def with_version_comparisons(docs: DataFrame, *versions: str) -> DataFrame:
    """Compare ``text`` with each of the text columns ``versions``. No shuffle.

    Adds the text's ``fingerprint``, and for each version a struct ``<version>_comparison`` with:

    ``fingerprint``: the version's own.
    ``removed``, ``added``: the sorted digests of the paragraphs that only the text has, and only the version.
    ``n_cells``: the size of the table that resolved them.
    ``likeness``: the common paragraphs as a share of all; 1 if neither side has any.

    Null, empty and blank texts have no paragraphs, a repeated paragraph counts once, and long texts are read whole.
    Every row stays, repeated or not, with its columns unless an added one replaces them. No rows give no rows.
    """
    carried = PassthroughColumns(docs)
    places = range(len(versions) + 1)
    digested = carried.rows.withColumns(
        {
            f"digests_{place}": paragraph_digests(carried[name])
            for place, name in enumerate(("text", *versions))
        }
    )
    tabled = digested.withColumns(
        {
            f"table_{place}": _build_iblt(F.col(f"digests_{place}"), F.lit(IBLT_WIDTH))
            for place in places
        }
    )
    added = {"fingerprint": _encode_fingerprint(F.col("table_0"))}
    for place, name in enumerate(versions, start=1):
        sides = [
            F.col(f"{part}_{side}")
            for part in ("digests", "table")
            for side in (0, place)
        ]
        added[f"{name}_comparison"] = _compare_versions(*sides)
    return carried.restore(tabled.withColumns(added), list(added))


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs."""
    return F.array_distinct(
        F.transform(_split_paragraphs(text), lambda paragraph: F.xxhash64(paragraph))
    )


def find_paragraphs_by_digest(text: Column, digests: Column) -> Column:
    """The paragraphs of ``text`` that recovered digests stand for."""
    paragraphs = _split_paragraphs(text)
    return bind_once(
        digests,
        lambda wanted: F.filter(
            paragraphs, lambda own: F.array_contains(wanted, F.xxhash64(own))
        ),
    )


def _split_paragraphs(text: Column) -> Column:
    lines = F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return F.transform(lines, lambda line: F.trim(line, F.lit(" \t\r")))


def _compare_versions(
    old: Column, new: Column, old_table: Column, new_table: Column
) -> Column:
    """Peel the fingerprints' difference, then that of ever larger tables until one resolves."""

    def may_hold(width: Column) -> Column:
        return F.abs(F.size(old) - F.size(new)) < _NUM_SUBTABLES * width

    def retry(found: Column, width: Column) -> Column:
        difference = _subtract_iblt(_build_iblt(old, width), _build_iblt(new, width))
        return F.coalesce(found, F.when(may_hold(width), _peel_iblt(difference, width)))

    def describe(found: Column) -> Column:
        common = F.size(old) - F.size(found["removed"])
        either = F.size(old) + F.size(found["added"])
        return F.struct(
            _encode_fingerprint(new_table).alias("fingerprint"),
            *[found[name].alias(name) for name in ("removed", "added", "n_cells")],
            F.when(either == 0, 1.0).otherwise(common / either).alias("likeness"),
        )

    first = F.when(
        may_hold(F.lit(IBLT_WIDTH)),
        _peel_iblt(_subtract_iblt(old_table, new_table), F.lit(IBLT_WIDTH)),
    )
    return bind_once(F.aggregate(F.lit(_RETRY_WIDTHS), first, retry), describe)


def _make_cell(cell: Column, count: Column, digests: Column, checks: Column) -> Column:
    return F.struct(
        cell.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checks.alias("checks"),
    )


def _cell_updates(digests: Column, width: Column, sign: int) -> Column:
    """What adding the digests, or with sign -1 taking them out, does to each of their cells."""

    def in_thirds(digest: Column) -> Column:
        places = [
            third * width + F.pmod(F.xxhash64(F.lit(third), digest), width)
            for third in range(_NUM_SUBTABLES)
        ]
        return F.array(
            *[
                _make_cell(place.cast("int"), F.lit(sign), digest, F.hash(digest))
                for place in places
            ]
        )

    return F.flatten(F.transform(digests, in_thirds))


def _build_iblt(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_cell_updates(digests, width, 1))


def _subtract_iblt(old: Column, new: Column) -> Column:
    negated = F.transform(
        new,
        lambda own: _make_cell(
            own["cell"], -own["count"], own["digests"], own["checks"]
        ),
    )
    return _sum_by_cell(F.concat(old, negated))


def _sum_by_cell(entries: Column) -> Column:
    """Add up the counts and XOR the rest, cell by cell, and drop the cells in which everything cancels."""

    def add(total: Column, entry: Column) -> Column:
        folded = [total[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")]
        return _make_cell(total["cell"], total["count"] + entry["count"], *folded)

    def totals(ordered: Column) -> Column:
        def is_border(place: Column) -> Column:
            return ~F.get(ordered, place)["cell"].eqNullSafe(
                F.get(ordered, place - 1)["cell"]
            )

        def total(first: Column, last: Column) -> Column:
            later = F.sequence(first + 1, last)
            summed = F.aggregate(
                later, ordered[first], lambda so_far, at: add(so_far, ordered[at])
            )
            return F.when(first == last, ordered[first]).otherwise(summed)

        def between(borders: Column) -> Column:
            return F.transform(
                F.slice(borders, 2, F.size(borders)),
                lambda end, run: total(borders[run], end - 1),
            )

        return bind_once(
            F.filter(F.sequence(F.lit(0), F.size(ordered)), is_border), between
        )

    summed = bind_once(F.sort_array(entries.cast(f"array<{_CELL_SCHEMA}>")), totals)
    return F.filter(
        summed,
        lambda own: (own["digests"] != 0) | (own["count"] != 0) | (own["checks"] != 0),
    )


def _peel_iblt(cells: Column, width: Column) -> Column:
    """All digests in a difference of tables, or null if some cannot be recovered."""

    def state(left: Column, removed: Column, added: Column, stalled: Column) -> Column:
        return F.struct(left, removed, added, stalled).cast(_PEELING_STATE_SCHEMA)

    def lone_digests(left: Column, sign: int) -> Column:
        alone = F.filter(
            left,
            lambda own: (own["count"] == sign)
            & (own["checks"] == F.hash(own["digests"])),
        )
        return F.array_distinct(alone["digests"])

    def one_pass(so_far: Column, _: Column) -> Column:
        left = so_far["cells"]

        def take_out(lone: Column) -> Column:
            rest = _sum_by_cell(
                F.concat(
                    left,
                    _cell_updates(lone[0], width, -1),
                    _cell_updates(lone[1], width, 1),
                )
            )
            stalled = F.size(lone[0]) + F.size(lone[1]) == 0
            removed = F.concat(so_far["removed"], lone[0])
            added = F.concat(so_far["added"], lone[1])
            return state(F.when(stalled, left).otherwise(rest), removed, added, stalled)

        peeled = bind_once(
            F.array(lone_digests(left, 1), lone_digests(left, -1)), take_out
        )
        return F.when(so_far["stalled"] | (F.size(left) == 0), so_far).otherwise(peeled)

    def outcome(end: Column) -> Column:
        found = F.struct(
            F.sort_array(end["removed"]),
            F.sort_array(end["added"]),
            _NUM_SUBTABLES * width,
        )
        return F.when(F.size(end["cells"]) == 0, found.cast(_DIFFERENCE_SCHEMA))

    start = state(cells, F.array(), F.array(), F.lit(False))
    return F.aggregate(
        F.array_repeat(F.lit(0), _PEELING_PASSES), start, one_pass, outcome
    )


def _encode_fingerprint(table: Column) -> Column:
    def as_text(own: Column) -> Column:
        checks = own["checks"].cast("long").bitwiseAND(0xFFFFFFFF)
        return F.concat_ws(
            ".", *map(F.hex, (own["cell"], own["count"], own["digests"], checks))
        )

    return F.concat(
        F.lit(_FINGERPRINT_PREFIX), F.array_join(F.transform(table, as_text), ",")
    )


def _decode_fingerprint(fingerprint: Column) -> Column:
    def from_numbers(numbers: Column) -> Column:
        checks = F.shiftright(F.shiftleft(numbers[3], 32), 32)
        return _make_cell(numbers[0], numbers[1], numbers[2], checks).cast(_CELL_SCHEMA)

    def from_text(own: Column) -> Column:
        return bind_once(
            F.transform(
                F.split(own, r"\."), lambda digits: F.conv(digits, 16, -10).cast("long")
            ),
            from_numbers,
        )

    cells = F.array_remove(
        F.split(F.substr(fingerprint, F.lit(len(_FINGERPRINT_PREFIX) + 1)), ","), ""
    )
    return F.transform(cells, from_text)
