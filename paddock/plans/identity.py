"""One identity for every horse, across spellings, country suffixes and namesakes.

Result rows name a horse, its parents and its age. Rows that agree in all of these are one
mention, so what follows works on as many rows as there are ways to write a horse, not on
starts. Mentions with a known dam and year of birth are linked in pairs:

* Pairs come from sorting mentions under keys that the same horse shares even if one field
  is misspelled. Neighbours are compared, not all pairs: links chain.
* Every field agrees, nearly agrees or differs. How often random mentions do so is measured;
  how often mentions of one horse do is fitted by expectation maximisation. Together they
  give the probability that a pair is one horse (the model of Fellegi and Sunter).
* Horses with different dams are never linked, whatever else agrees.

Mentions without a dam or year of birth join the one horse that fits what they do say. If
several fit, they stay apart: a bridge between namesakes would merge their careers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import valid_date
from paddock.operators.graph import connected_components, join_unique
from paddock.sources.storage import stored

TEXTS = ["name", "sire", "dam", "damsire"]
FIELDS = [*TEXTS, "country", "born"]
MISSING, EQUAL, NEAR, DIFFERENT = range(4)
#: Following mentions that each one is compared with under a key.
NEIGHBOURS = 2
#: Accented letters and what they are read as.
ACCENTED = "áàâäãåéèêëíìîïóòôöõøúùûüýÿçñ"
PLAIN = "aaaaaaeeeeiiiioooooouuuuyycn"
_COUNTRY = r"\(([A-Za-z]{2,3})\)$"


def plain_name(name: Column) -> Column:
    """Letters and digits of a name in lower case, without accents or country suffix."""
    bare = F.translate(F.lower(F.regexp_replace(name, _COUNTRY, "")), ACCENTED, PLAIN)
    return F.regexp_replace(bare, r"[^\p{L}\p{N}]", "")


def horse_mentions(results: DataFrame) -> DataFrame:
    """runner_id and horse of every row with a horse, with what it says about the horse.

    ``mention`` is the same for rows that say the same; ``id`` is its hash. Missing parents
    and countries are empty, a missing year of birth is null.
    """
    age = F.when(F.col("age").rlike(r"^[0-9]{1,2}\z"), F.col("age").cast("int"))
    said = results.where("horse != ''").select(
        "runner_id", "horse", plain_name(F.col("horse")).alias("name"),
        *[plain_name(F.col(c)).alias(c) for c in ("sire", "dam", "damsire")],
        F.upper(F.regexp_extract("horse", _COUNTRY, 1)).alias("country"),
        (F.year(valid_date("race_date")) - age).alias("born"),
    )
    # A name of signs only is kept as it is written.
    said = said.withColumn("name", F.when(F.col("name") == "", F.col("horse")).otherwise(F.col("name")))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FIELDS]
    return said.withColumn("mention", F.concat_ws("\x1f", *parts))


def _agreement(field: str) -> Column:
    """How two mentions ``a`` and ``b`` agree in a field."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    if field == "born":
        missing, near = a.isNull() | b.isNull(), F.abs(a - b) == 1
    else:
        missing = (a == "") | (b == "")
        near = F.levenshtein(a, b, 2) >= 0 if field in TEXTS else F.lit(False)
    level = F.when(missing, MISSING).when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT)
    return level.alias(field)


def candidate_pairs(mentions: DataFrame) -> DataFrame:
    """Mentions ``a`` and ``b`` that stand next to each other under some key."""
    keys = [("name", "dam"), ("name", "born"), ("dam", "born"), ("name", "sire")]
    listed = F.array_compact(F.array(*[
        F.when((F.col(a) != "") & (F.col(b).cast("string") != ""), F.concat_ws("\x1f", F.lit(a + b), a, b))
        for a, b in keys
    ]))
    whole = F.struct("id", *FIELDS)
    under = Window.partitionBy("key").orderBy("dam", "name", "born", "sire", "id")
    sorted_ = mentions.withColumn("key", F.explode(listed)).select(
        whole.alias("a"), F.array(*[F.lead(whole, n).over(under) for n in range(1, NEIGHBOURS + 1)]).alias("next")
    )
    pairs = sorted_.select("a", F.explode(F.array_compact("next")).alias("b"))
    return pairs.dropDuplicates(["a", "b"])


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every combination of agreements among some pairs, and how often it occurs."""
    counted = pairs.select(*map(_agreement, FIELDS)).groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n"))
    rows = counted.collect()  # at most 4 to the power of the fields
    levels = np.array([[r[f] for f in FIELDS] for r in rows], dtype=np.int64).reshape(-1, len(FIELDS))
    return levels, np.array([r["n"] for r in rows], dtype=np.float64)


def _shares(levels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each field, the share of each agreement among the pairs that have the field."""
    shares = np.ones((len(FIELDS), 4))
    for i in range(len(FIELDS)):
        seen = np.bincount(levels[:, i], counts, minlength=4)[1:] + [0.1, 0.1, 0.1]
        shares[i, 1:] = seen / seen.sum()
    return shares


def agreement_weights(
    levels: np.ndarray, counts: np.ndarray, random: np.ndarray
) -> tuple[float, np.ndarray]:
    """Log-odds of a candidate pair to be one horse: a base, and an amount for each agreement.

    ``levels`` and ``counts`` are the candidates' patterns, ``random`` the shares of each
    agreement among random pairs, which stay as they are. Steps go on until the share of
    matches settles.
    """
    same = np.tile([1.0, 0.9, 0.08, 0.02], (len(FIELDS), 1))
    matches, before = 0.5, 0.0
    fields = np.arange(len(FIELDS))
    while abs(matches - before) > 1e-7:
        weights = np.log(same / random)
        weights[:, MISSING] = 0
        odds = np.log(matches / (1 - matches)) + weights[fields, levels].sum(axis=1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        before, matches = matches, float(np.clip((counts @ chance) / counts.sum(), 1e-6, 1 - 1e-6))
        same = _shares(levels, counts * chance)
    return float(np.log(matches / (1 - matches))), weights


def linked_mentions(mentions: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs of mentions (src, dst) that are one horse with a probability of ``least``."""
    pairs = stored(candidate_pairs(mentions))
    levels, counts = _patterns(pairs)
    if not len(counts):
        return pairs.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))
    # Two hashes modulo the number of mentions deal each one a random partner or so.
    size = mentions.count()
    dealt = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(size)).alias("slot")
    whole = F.struct("id", *FIELDS)
    random = mentions.select(whole.alias("a"), dealt(1)).join(mentions.select(whole.alias("b"), dealt(2)), "slot")
    base, weights = agreement_weights(levels, counts, _shares(*_patterns(random.where("a.id != b.id"))))
    score = F.lit(base)
    for field, own in zip(FIELDS, weights.tolist()):
        score += F.element_at(F.array(*map(F.lit, own)), F.col(field) + 1)
    scored = pairs.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"), *map(_agreement, FIELDS))
    return scored.where((score >= float(np.log(least / (1 - least)))) & (F.col("dam") != DIFFERENT)).select("src", "dst")


def _fitting(loose: DataFrame, horses: DataFrame) -> DataFrame:
    """id and component of mentions that leave something open and fit exactly one horse.

    What a mention says in full is looked up first, then its name with one other field, then
    its name alone. Each look-up finds the horse if no other says the same.
    """
    keys = [["name", "sire", "damsire", "born"], ["name", "dam"], ["name", "sire"], ["name", "born"], ["name"]]
    found = loose
    for i, key in enumerate(keys):
        only = horses.groupBy(*key).agg(F.min("component").alias(f"_{i}"), F.max("component").alias("_last"))
        only = only.where(F.col(f"_{i}") == F.col("_last")).drop("_last")
        found = found.join(only, key, "left")
    fits = F.coalesce(*[F.col(f"_{i}") for i in range(len(keys))])
    # A known field must not contradict the horse: its own value has to occur there.
    return found.select("id", *FIELDS, fits.alias("component")).where("component is not null")


def horse_identities(results: DataFrame) -> DataFrame:
    """The identity of the horse on every row: runner_id, horse_id, horse and horse_name.

    horse_id is the smallest runner_id of all rows of the horse, horse_name its most frequent
    spelling. Rows without a horse are left out.
    """
    rows = stored(horse_mentions(results))
    mentions = stored(rows.groupBy("mention", *FIELDS).agg(F.min("runner_id").alias("id")))
    complete = F.col("born").isNotNull() & (F.col("dam") != "")
    full = mentions.where(complete)
    linked = connected_components(linked_mentions(full)).select(F.col("vertex").alias("id"), "component")
    horses = stored(full.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id")))

    loose = mentions.where(~complete)
    fitting = _fitting(loose, horses)
    # Known fields of a mention have to occur on the horse.
    said = horses.groupBy("component").agg(*[F.collect_set(c).alias(f"_{c}") for c in ("sire", "dam", "born")])
    agrees = F.lit(True)
    for c in ("sire", "dam", "born"):
        known = F.col(c).isNotNull() & (F.col(c).cast("string") != "")
        agrees &= ~known | F.array_contains(f"_{c}", F.col(c)) | (F.size(f"_{c}") == 0)
    fitting = fitting.join(said, "component").where(agrees).select("id", "component")
    # Those that fit no horse are one if they say the same name and parents.
    alone = loose.join(fitting, "id", "left")
    own = F.min("id").over(Window.partitionBy("name", "sire", "dam", "damsire", "born"))
    alone = alone.withColumn("component", F.coalesce("component", own))
    named = horses.select("mention", "component").unionByName(alone.select("mention", "component"))

    held = join_unique(rows.select("mention", "runner_id", "horse"), named, "mention").drop("mention")
    spelled = held.groupBy("component", "horse").agg(F.count(F.lit(1)).alias("n"), F.min("runner_id").alias("first"))
    best = spelled.groupBy("component").agg(
        F.min("first").alias("horse_id"), F.min_by("horse", F.struct(-F.col("n"), "horse")).alias("horse_name")
    )
    return join_unique(held, best, "component").select("runner_id", "horse_id", "horse", "horse_name")
