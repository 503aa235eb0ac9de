"""Near-duplicate documents by Jaccard similarity of their word n-grams.

The method is a token-group matrix: similar documents are partitioned into
groups, a group keeps the union of its members' n-grams, the overlap of a
document with that union bounds its similarity to every member, and only
groups whose bound reaches the threshold are opened and compared.

1. Documents with equal n-gram sets form one class; a class is compared once.
2. Min-hash bands bring similar classes into families (two sets at the lowest
   permitted similarity of 0.8 fail to share a band with a probability of 6e-9).
3. A family is cut into groups of bounded size, the most similar documents
   together.  Each group resolves its inner links in one task.  Families of
   several groups also compare a few common pivots with every group, which joins
   nearly all that belongs together without pairs across groups.
4. Where a family is still in parts, its template is taken: the n-grams that most
   members hold.  A document is then known by its edits, the n-grams it adds, and
   by the number it misses.  Documents close to the template link through the
   closest; of the others, most can only link where they share a rare edit.  Only
   the groups found so are counted against a document, by the stored n-gram union
   of the group, and only those that hold enough of its n-grams are opened.

Nothing emits all pairs of a family, and no task holds more than a group and
a bounded block of queries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from fleetpay.llm.components import components
from fleetpay.llm.storage import stored
from fleetpay.llm.words import mix, shingle_set

BANDS, BAND_ROWS = 36, 4
GROUP_DOCS = 256
GROUP_NGRAMS = 2_000_000
PIVOTS = 16
BITMAP_WORDS = 1 << 17
_SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))


def _bands(grams: np.ndarray) -> np.ndarray:
    """One signed 64-bit value for each min-hash band of an n-gram set."""
    least = np.empty(_SEEDS.size, np.uint64)
    for k, seed in enumerate(_SEEDS):
        least[k] = ((grams ^ seed) * (seed | np.uint64(1))).min()
    rows = least.reshape(BANDS, BAND_ROWS)
    band = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        band = mix(band * np.uint64(31) + rows[:, k])
    return band.view(np.int64)


def _signatures(n: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[int, tuple] = {}
            out = []
            for key, text in zip(batch["text_key"], batch["text"]):
                if key not in seen:
                    grams = shingle_set(text, n)
                    node = int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)
                    seen[key] = (grams.size, node, _bands(grams)) if grams.size else (0, None, None)
                out.append(seen[key])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                "n_shingles": [x[0] for x in out],
                                "node": pd.array([x[1] for x in out], dtype="Int64"),
                                "bands": [x[2] for x in out]})
    return run


def overlaps(sets: list[np.ndarray], others: list[np.ndarray] | None = None) -> np.ndarray:
    """Sizes of the intersections of each set with each of the others (by
    default the sets themselves), by blocks of columns of the incidence matrix."""
    both = sets if others is None else sets + others
    total = np.zeros((len(sets), len(both) - (0 if others is None else len(sets))))
    if not both:
        return total
    owner = np.repeat(np.arange(len(both)), [s.size for s in both])
    grams, column, count = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    place = np.full(grams.size, -1)
    place[shared] = np.arange(shared.size)
    column = place[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(1, 4_000_000 // len(both))
    for start in range(0, shared.size, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        m = np.zeros((len(both), min(width, shared.size - start)), np.float32)
        m[owner[lo:hi], column[lo:hi] - start] = 1
        total += m @ m.T if others is None else m[:len(sets)] @ m[len(sets):].T
    if others is None:
        np.fill_diagonal(total, [s.size for s in sets])
    return total


def _linked(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a[:, None] + b[None, :] - shared)


def _members(batch: pd.DataFrame, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
    batch = batch.drop_duplicates("node")
    return batch["node"].to_numpy(np.int64), [shingle_set(t, n) for t in batch["text"]]


def _inner_links(n: int, percent: int):
    """The local component of every member of one group."""
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        family = int(batch["family"].iloc[0])
        nodes, sets = _members(batch, n)
        size = np.array([s.size for s in sets], float)
        link = _linked(overlaps(sets), size, size, percent)
        root = np.arange(nodes.size)
        while True:
            least = np.where(link, root[None, :], nodes.size).min(axis=1)
            if (least == root).all():
                break
            root = least
        return pd.DataFrame({"family": family, "u": nodes, "v": nodes[root]})
    return run


def _outer_links(percent: int):
    """Links between the queries and the members of one opened group."""
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        asked, members = batch[batch["query"]], batch[~batch["query"]]
        queries, sets = ([np.asarray(g, np.int64) for g in side["grams"]] for side in (asked, members))
        link = _linked(overlaps(queries, sets), np.array([q.size for q in queries], float),
                       np.array([s.size for s in sets], float), percent)
        rows, cols = np.nonzero(link)
        return pd.DataFrame({"u": asked["part"].to_numpy(np.int64)[rows],
                             "v": members["part"].to_numpy(np.int64)[cols]}).drop_duplicates()
    return run


def _gram_sets(n: int):
    """The n-grams of every member of one group, and their union in a row
    without a node."""
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.drop_duplicates("node")
        sets = [shingle_set(t, n).view(np.int64) for t in batch["text"]]
        return pd.DataFrame({"family": int(batch["family"].iloc[0]), "group": int(batch["group"].iloc[0]),
                             "node": pd.array([*batch["node"], None], dtype="Int64"),
                             "part": pd.array([*batch["part"], None], dtype="Int64"),
                             "least": [*(x.size for x in sets), min(x.size for x in sets)],
                             "grams": [*sets, np.unique(np.concatenate(sets))]})
    return run


def _enough(shared, size, least, percent: int):
    """Whether ``shared`` n-grams allow a similarity of ``percent`` / 100 to a set
    of at least ``least``."""
    return (100 * shared >= percent * size) & ((100 + percent) * shared >= percent * (size + least))


def _within_bound(percent: int):
    """The queries of one group of which its unions hold enough n-grams and edits."""
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        asked, held = batch[batch["query"]], batch[~batch["query"]].iloc[0]
        shared, edits = (np.array([np.isin(g, held[c], assume_unique=True).sum() for g in asked[c]], np.int64)
                         for c in ("grams", "edits"))
        enough = _enough(shared, asked["least"].to_numpy(), held["least"], percent)
        apart = np.array([(held["slack"] + (100 + percent) * np.abs(held["missing"] - m)).min() for m in asked["missing"]], np.int64)
        slack = np.array([x[0] for x in asked["slack"]], np.int64)
        return asked[enough & (slack + apart <= 2 * (100 + percent) * edits)][["family", "group", "node"]]
    return run


def _without_common_edits(members: DataFrame, profile: DataFrame, asking: DataFrame, percent: int) -> DataFrame:
    """``family, group, node`` where a group has a document that is close enough to
    the template, and misses a like number of its n-grams, to link without a common edit."""
    best = profile.groupBy("family", "missing").agg(F.min("slack").alias("slack")).groupBy("family").agg(
        F.collect_list(F.struct("missing", "slack")).alias("best"))
    close = f"slack + x.slack + {100 + percent} * abs(missing - x.missing) <= 0"
    asked = members.select("family", "group", "node", "missing", "slack").join(asking.select("node"), "node", "left_semi")
    few = asked.join(best, "family").withColumn("best", F.expr(f"filter(best, x -> {close})")).where("size(best) > 0")
    met = few.select("family", F.col("group").alias("own"), "node", F.col("missing").alias("m"), F.col("slack").alias("s"),
                     F.explode("best.missing").alias("missing")).join(profile, ["family", "missing"])
    return met.where((F.col("group") != F.col("own")) & (
        F.col("s") + F.col("slack") + (100 + percent) * F.abs(F.col("m") - F.col("missing")) <= 0)).select("family", "group", "node")


# Queries of a group are dealt over blocks, each of which meets the whole group.
_BLOCK = "pmod(xxhash64(node, 2), blocks) as block"
_EVERY_BLOCK = "explode(sequence(0L, blocks - 1)) as block"


def _query_blocks(queries: DataFrame) -> DataFrame:
    return queries.groupBy("family", "group").agg(F.ceil(F.count("*") / GROUP_DOCS).alias("blocks"))


def _template(batch: pd.DataFrame) -> pd.DataFrame:
    """The n-grams that most of the given members of a family hold, and how many
    of these members hold each other n-gram that is not in one alone."""
    sets = [np.asarray(g, np.int64) for g in batch["grams"]]
    grams, count = np.unique(np.concatenate(sets), return_counts=True)
    most = 2 * count > len(sets)
    common = ~most & (count > 1)
    return pd.DataFrame({"family": [int(batch["family"].iloc[0])], "template": [grams[most]],
                         "edits": [grams[common]], "shares": [count[common]]})


def _templates(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each group with the template of its family.  The template comes
    from as many members as one group has; any set of n-grams gives right links,
    a typical one gives few edits."""
    groups = sets.where("node is null").select("family", "group")
    sizes = groups.groupBy("family").agg(F.count("*").alias("groups"))
    some = sets.where("node is not null").join(sizes, "family").where("pmod(xxhash64(node, 3), groups) = 0")
    found = some.select("family", "grams").groupBy("family").applyInPandas(
        _template, "family bigint, template array<bigint>, edits array<bigint>, shares array<bigint>")
    rare = F.sum(F.floor((100 - percent) * F.col("least") / 100) + 1)
    ranges = sets.where("node is not null").groupBy("family").agg(F.ceil(rare / GROUP_NGRAMS).alias("ranges"))
    return stored(groups.join(ranges, "family").join(found, "family", "left"), "templates")


def _template_of(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row = batch.iloc[0]
    return tuple(np.zeros(0, np.int64) if row[c] is None else np.asarray(row[c], np.int64)
                 for c in ("template", "edits", "shares"))


def _differences(percent: int):
    """The edits of every member of one group, and their union in a row without a node."""
    def run(members: pd.DataFrame, templates: pd.DataFrame) -> pd.DataFrame:
        template = _template_of(templates)[0]
        edits = [np.setdiff1d(np.asarray(g, np.int64), template, assume_unique=True) for g in members["grams"]]
        added, size = np.array([e.size for e in edits], np.int64), members["least"].to_numpy(np.int64)
        return pd.DataFrame({"family": members["family"].iloc[0], "group": members["group"].iloc[0],
                             "node": pd.array([*members["node"], None], dtype="Int64"),
                             "part": pd.array([*members["part"], None], dtype="Int64"),
                             "size": [*size, 0], "missing": [*(template.size - (size - added)), 0],
                             "slack": [*((100 + percent) * added - (100 - percent) * size), 0],
                             "edits": [*edits, np.unique(np.concatenate(edits))]})
    return run


def _edited(sets: DataFrame, templates: DataFrame, percent: int) -> DataFrame:
    """Every member by its ``edits`` and the number of template n-grams ``missing``
    and, without a node, the union of the edits of each group.

    Two documents with ``s`` common edits differ in all their other edits, and in as
    many template n-grams as lies between the difference and the sum of ``missing``.
    With ``w = 100 + percent`` they can link only if the sum of their slacks and ``w``
    times the difference is at most ``2 * w * s``, and do link if the sum of their
    slacks and ``w`` times the sum is."""
    members = sets.where("node is not null").select("family", "group", "node", "part", "least", "grams")
    return stored(members.groupBy("family", "group").cogroup(templates.groupBy("family", "group")).applyInPandas(
        _differences(percent), "family bigint, group bigint, node bigint, part bigint, size bigint, missing bigint, "
                               "slack bigint, edits array<bigint>"), "edits")


# What is known of the document of each rare edit; ``left`` counts its edits that are not among them.
_HELD = {"node": "bigint", "part": "bigint", "missing": "bigint", "slack": "bigint", "left": "bigint", "asks": "boolean"}


def _rare_edits(percent: int):
    """The rare edits of one group's members, in one row for each range of hashes.

    A similar document lacks a bounded number of a document's n-grams.  Of one edit
    more than that, taken in an order common to the family, both hold a common one
    if they have any."""
    def run(members: pd.DataFrame, templates: pd.DataFrame) -> pd.DataFrame:
        _, common, shares = _template_of(templates)
        taken = []
        for edits, size in zip(members["edits"], members["size"]):
            edits = np.asarray(edits, np.int64)
            place = np.minimum(np.searchsorted(common, edits), max(common.size - 1, 0))
            known = np.where(common[place] == edits, shares[place], 0) if common.size else np.zeros(edits.size)
            taken.append(edits[np.lexsort((edits, known))][:(100 - percent) * size // 100 + 1])
        count = [t.size for t in taken]
        members = members.assign(left=[len(e) - n for e, n in zip(members["edits"], count)])
        edits, ranges = np.concatenate(taken), int(templates["ranges"].iloc[0])
        columns = {c: np.repeat(members[c].to_numpy(), count) for c in _HELD}
        rows, dealt = [], mix(edits.view(np.uint64)) % np.uint64(ranges)
        for k in range(ranges):
            here = dealt == k
            rows.append({"family": members["family"].iloc[0], "range": k, "ranges": ranges, "group": members["group"].iloc[0],
                         "edit": edits[here], **{c: v[here] for c, v in columns.items()}})
        return pd.DataFrame(rows)
    return run


def _meeting(percent: int):
    """Asking documents and the other groups where another part shares enough of their edits.

    Edits are counted for each pair of documents, except for those that very many
    hold: one of these is enough to name a group."""
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        held = pd.DataFrame({c: np.concatenate(batch[c].tolist()) for c in ("edit", *_HELD)})
        held["group"] = np.repeat(batch["group"].to_numpy(), [len(e) for e in batch["edit"]])
        edits = held.groupby("edit").agg(holders=("node", "size"), low=("part", "min"), high=("part", "max"))
        held = held.join(edits.loc[edits["low"] != edits["high"], "holders"], on="edit", how="inner").sort_values("node")
        common = held["holders"] > 4 * GROUP_DOCS
        found = [held[["group", "node"]].iloc[:0]]

        places = held[common].groupby(["edit", "group"], as_index=False).agg(low=("part", "min"), high=("part", "max"))
        asked = held.loc[common & held["asks"].astype(bool), ["edit", "group", "node", "part"]]
        for start in range(0, len(asked), 1 << 14):
            met = asked.iloc[start:start + (1 << 14)].merge(places, on="edit", suffixes=("_own", ""))
            met = met[(met["group"] != met["group_own"]) & ((met["low"] != met["part"]) | (met["high"] != met["part"]))]
            found.append(met[["group", "node"]].drop_duplicates())

        rare = held[~common]
        known = rare.drop_duplicates("node").set_index("node")
        asked = rare.loc[rare["asks"].astype(bool), ["edit", "node", "holders"]]
        block = (asked["holders"].cumsum() // 2_000_000).groupby(asked["node"]).transform("min")
        for _, some in asked.groupby(block):
            met = some[["edit", "node"]].merge(rare[["edit", "node"]], on="edit", suffixes=("", "_other"))
            pairs = met.groupby(["node", "node_other"], as_index=False).size()
            a, b = (known.loc[pairs[c]].reset_index() for c in ("node", "node_other"))
            need = (a["slack"] + b["slack"] + (100 + percent) * (a["missing"] - b["missing"]).abs()) / (2 * (100 + percent))
            enough = pairs["size"] * int(batch["ranges"].iloc[0]) >= need - np.maximum(a["left"], b["left"])
            met = enough & (a["group"] != b["group"]) & (a["part"] != b["part"])
            found.append(pd.DataFrame({"group": b["group"], "node": a["node"]})[met].drop_duplicates())
        return pd.concat(found).drop_duplicates().assign(family=batch["family"].iloc[0])[["family", "group", "node"]]
    return run


def groups_in_reach(sets: DataFrame, asking: DataFrame, percent: int, templates: DataFrame | None = None,
                    edited: DataFrame | None = None) -> DataFrame:
    """``family, group, node`` for each node of ``asking`` and each other group of
    its family that may hold a document similar to it.

    ``sets`` has one row for each ``node`` with its ``family``, ``group`` and
    distinct ``grams``, and one without a node for the union of each group;
    ``least`` is the size of the smallest set in it.  Where ``asking`` gives the
    ``part`` of each node, documents of one part are known to belong together, and
    so are all that do not ask; links within a part are not looked for.

    Groups are found by rare edits of the family's template, or where two documents
    may be so close to it that they link without a common edit.  The n-grams and edits
    of a document are then counted against the unions of each group found: a
    similar document shares a number of them that follows from both sizes.
    """
    if "part" not in asking.columns:
        asking = asking.withColumn("part", F.col("node"))
    if templates is None:
        templates = _templates(sets, percent)
    if edited is None:
        edited = _edited(sets.withColumn("part", F.col("node")), templates, percent)
    members = edited.where("node is not null")
    profile = members.groupBy("family", "group", "missing").agg(F.min("slack").alias("slack"))
    near = _without_common_edits(members, profile, asking, percent)
    marked = members.drop("part").join(
        asking.select("node", "part", F.lit(True).alias("asks")), "node", "left").withColumns({
            "asks": F.col("asks").isNotNull(), "part": F.coalesce("part", F.lit(-2**63).cast("bigint"))})
    rare = marked.groupBy("family", "group").cogroup(templates.groupBy("family", "group")).applyInPandas(
        _rare_edits(percent), "family bigint, range bigint, ranges bigint, group bigint, edit array<bigint>, "
        + ", ".join(f"{name} array<{kind}>" for name, kind in _HELD.items()))
    met = rare.groupBy("family", "range").applyInPandas(_meeting(percent), "family bigint, group bigint, node bigint")
    found = stored(met.unionByName(near).distinct(), "found")
    blocks = _query_blocks(found)
    queries = found.join(blocks, ["family", "group"]).select("family", "group", F.expr(_BLOCK), "node").join(
        sets.select("node", "least", "grams"), "node").join(
        members.select("node", F.array("missing").alias("missing"), F.array("slack").alias("slack"), "edits"), "node").withColumn("query", F.lit(True))
    unions = sets.where("node is null").select("family", "group", "least", "grams").join(
        edited.where("node is null").select("family", "group", "edits"), ["family", "group"]).join(
        profile.groupBy("family", "group").agg(F.collect_list("missing").alias("missing"), F.collect_list("slack").alias("slack")),
        ["family", "group"])
    held = unions.join(blocks, ["family", "group"]).select(
        "family", "group", F.expr(_EVERY_BLOCK), F.lit(0).cast("bigint").alias("node"), "least", "grams", "missing", "slack", "edits",
        F.lit(False).alias("query"))     # no null ids, which pandas would turn into floats
    return queries.unionByName(held).groupBy("family", "group", "block").applyInPandas(
        _within_bound(percent), "family bigint, group bigint, node bigint")


def _links_across(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``u, v`` between the parts of each family.

    Parts with few edits link with the document of the fewest.  The members of all
    other parts are compared with the groups that hold enough of their n-grams."""
    templates = _templates(sets, percent)
    edited = _edited(sets, templates, percent)
    slack = edited.where("node is not null").select(
        "family", "node", "part", (F.col("slack") + (100 + percent) * F.col("missing")).alias("slack"))
    typical = slack.groupBy("family").agg(F.min(F.struct("slack", "part")).alias("typical"))
    parts = stored(slack.groupBy("family", "part").agg(F.min("slack").alias("slack")).join(typical, "family").select(
        "part", F.col("typical.part").alias("main"), (F.col("slack") + F.col("typical.slack") <= 0).alias("near")), "parts-near")
    few = parts.where("near").select(F.col("part").alias("u"), F.col("main").alias("v"))
    asking = slack.select("node", "part").join(parts.where("not near and part <> main").select("part"), "part", "left_semi")
    reach = stored(groups_in_reach(sets, asking, percent, templates, edited), "reach")
    blocks = _query_blocks(reach)
    queries = reach.join(blocks, ["family", "group"]).select(
        "family", "group", F.expr(_BLOCK), "node", F.lit(True).alias("query"))
    opened = sets.where("node is not null").select("family", "group", "node").join(blocks, ["family", "group"]).select(
        "family", "group", F.expr(_EVERY_BLOCK), "node",
        F.lit(False).alias("query"))
    meeting = queries.unionByName(opened).join(sets.select("node", "part", "grams"), "node")
    return stored(meeting.groupBy("family", "group", "block").applyInPandas(
        _outer_links(percent), "u bigint, v bigint").unionByName(few), "outer-links")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the text of each class's representative document.

    A bitmap of bounded size, with a bit for the hash of every wanted document,
    keeps most other texts out of the shuffle."""
    place = F.xxhash64("doc_id", "text_key")
    word, bit = F.pmod(place, F.lit(BITMAP_WORDS)).alias("word"), F.expr("shiftleft(1L, cast(shiftright(xxhash64(doc_id, text_key), 40) & 63 as int))")
    bitmap = wanted.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    near = docs.select("*", word).join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    keyed = near.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "text")
    w = wanted.withColumnsRenamed({"doc_id": "rep_id", "text_key": "rep_key"})
    return keyed.join(w, F.col("d").eqNullSafe(F.col("rep_id")) & (F.col("k") == F.col("rep_key"))).drop(
        "d", "k", "rep_id", "rep_key")


def _grouped(members: DataFrame) -> DataFrame:
    """``members`` with their ``group``.  Documents of one min-hash band stay
    together, in chunks of a quarter of a group."""
    several = members.where("groups > 1")
    chunks = several.groupBy("family", "cell").agg(F.greatest(
        F.ceil(4 * F.count("*") / GROUP_DOCS), F.ceil(4 * F.sum("n_shingles") / GROUP_NGRAMS)).alias("chunks"))
    placed = several.join(chunks, ["family", "cell"]).withColumn(
        "group", F.expr("pmod(xxhash64(cell, pmod(xxhash64(node), chunks)), groups)")).drop("chunks")
    return stored(members.where("groups = 1").withColumn("group", F.lit(0).cast("bigint")).unionByName(placed), "groups")


def near_duplicate_classes(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their sets of ``n``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100 (80 or more).  A document of
    fewer than ``n`` words has its whole word sequence as its only n-gram.
    ``component_id`` is the least ``doc_id`` that links reach, the document
    included.

    Null and empty texts have no n-grams and link with nothing.  Rows may
    repeat: equal rows give equal results, and rows that repeat an id with
    another text are judged by their own text.  A null ``doc_id`` never names
    a component that holds another id.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    return _classes(docs, n, percent).drop("text_key")


def _classes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    docs = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    signed = stored(docs.mapInPandas(
        _signatures(n), "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, bands array<bigint>"),
        "signatures")

    bands = signed.where("node is not null").select("node", F.explode("bands").alias("band"))
    leads = stored(bands.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where(
        "lead < last").select("band", "lead"), "bands")
    edges = bands.join(leads, "band").select(F.col("node").alias("u"), F.col("lead").alias("v")).where("u <> v")
    families = components(edges.distinct())

    classes = signed.where("node is not null").groupBy("node", "n_shingles").agg(
        F.min(F.struct("doc_id", "text_key")).alias("rep"), F.min("doc_id").alias("least"),
        F.min(F.col("bands")[0]).alias("cell"))
    members = classes.join(families, "node").select(
        "node", F.col("component").alias("family"), "n_shingles", "rep.doc_id", "rep.text_key", "cell")
    sizes = members.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("grams")).select(
        "family", "n", F.greatest(F.ceil(F.col("n") / GROUP_DOCS), F.ceil(F.col("grams") / GROUP_NGRAMS)).alias("groups"))
    members = _grouped(stored(members.join(sizes, "family"), "members"))

    pivot = (F.col("groups") > 1) & (F.expr("pmod(xxhash64(node, 1), n)") < PIVOTS)
    placed = members.select("family", "node", "doc_id", "text_key", F.explode(
        F.when(pivot, F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).otherwise(F.array("group"))).alias("group"))
    links = stored(_texts(docs, placed).groupBy("family", "group").applyInPandas(
        _inner_links(n, percent), "family bigint, u bigint, v bigint"), "links")

    several = members.where("groups > 1")
    resolved = links.groupBy("u").agg(F.min("v").alias("v"))
    if not several.isEmpty():
        first = components(links.join(several.select(F.col("node").alias("u")), "u", "left_semi").select("u", "v"))
        parts = stored(several.join(first, "node"), "parts")
        apart = parts.groupBy("family").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        split = parts.join(apart.select("family"), "family", "left_semi").select(
            "family", "group", "node", F.col("component").alias("part"), "doc_id", "text_key")
        sets = stored(_texts(docs, split).groupBy("family", "group").applyInPandas(
            _gram_sets(n), "family bigint, group bigint, node bigint, part bigint, least bigint, grams array<bigint>"), "gram-sets")
        more = _links_across(sets, percent)
        joined = components(first.select(F.col("node").alias("u"), F.col("component").alias("v")).unionByName(more))
        resolved = resolved.join(joined.withColumnRenamed("node", "u"), "u", "left").select(
            "u", F.coalesce("component", "v").alias("v"))

    rooted = classes.join(resolved.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("root"), "least")
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.join(named, "root").select("node", "component_id")
    found = signed.select("doc_id", "text_key", "n_shingles", "node")
    return found.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"), "text_key")


def one_of_each_class(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one of
    the least id.  Rows of null or empty text stay, and so do rows without an
    id.  Rows that repeat both id and text are kept once."""
    found = _classes(docs, n, percent).where("doc_id is not null and n_shingles > 0").groupBy("doc_id", "text_key").agg(
        F.max(F.col("component_id") < F.col("doc_id")).alias("_later"), F.count("*").alias("_copies"))
    marks = found.where("_later or _copies > 1").withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    whole = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    marked = whole.join(marks, (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").where(
        "_later is null or not _later")
    once = marked.where("_copies is null or _copies = 1").unionByName(
        marked.where("_copies > 1").dropDuplicates(["_id", "_key"]))
    return once.select(*[F.col("row")[c].alias(c) for c in docs.columns])
