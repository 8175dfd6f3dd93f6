"""Fingerprints of documents that survive edits: content words near common ones.

Articles, pronouns and other common words occur all over natural prose, but
rarely in menus, adverts and lists. Each of them is an anchor, and the next
``CHAIN`` content words after it form a signature. A text's fingerprint is the
set of its signatures, and two texts are as alike as their sets overlap
(Jaccard).

Comparing is pruned in two steps for pairs that can't be alike enough: sets
are partitioned by length, since sets of very different lengths can't overlap
much; and as all sets are sorted the same way, two similar ones must share a
signature near their beginnings.

All steps are SQL functions on columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Content words of a signature.
CHAIN = 3
#: Likeness from which texts are near duplicates.
NEAR = 0.8

# Common words in English, German, French and Spanish.
ANCHORS = """
the of and to in is it that was for on are with as at be this have from or by he she they not but his her which you we
der die das und ist nicht ein eine zu den dem mit von auf für im sich des auch es an werden aus er sie wir ich
le la les et est un une des du dans que qui pour pas sur au avec ce il elle nous vous ne se son sa ou
el los las y es en un una por con para no lo su al como más pero sus le ya o este sí porque
"""

_COMMON = sorted(set(ANCHORS.split()))


def add_signatures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the sorted signatures of column ``text``, 32-bit hashes without repeats.

    The beginning of a text is an anchor too, so only texts without letters
    and digits have no signatures, null and empty ones among them. Chains at
    the end of a text may be shorter.
    """
    words, parts = f"__{name}_words", f"__{name}_parts"
    marked = F.transform(words, lambda w: F.when(w.isin(_COMMON), "|").otherwise(w))
    # What stands between anchors; a chain may reach over the next ones.
    between = F.split(F.concat(F.lit("| "), F.trim(F.array_join(marked, " "))), r" *\|[ |]*")
    follow = F.arrays_zip(F.col(parts).alias("a"), F.slice(parts, F.lit(2), F.size(parts)).alias("b"), F.slice(parts, F.lit(3), F.size(parts)).alias("c"))
    chain = lambda x: F.substring_index(F.concat_ws(" ", x["a"], x["b"], x["c"]), " ", CHAIN)
    return (docs.withColumn(words, F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
            .withColumn(parts, F.filter(between, lambda x: x != ""))
            .withColumn(name, F.sort_array(F.array_distinct(F.transform(follow, lambda x: F.hash(chain(x))))))
            .drop(words, parts))


def as_text(signatures: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature."""
    return F.lower(F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def length_class(signatures: Column, least: float) -> Column:
    """The partition of a set by its length; sets that are ``least`` alike are in the same or in neighbouring ones."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / -math.log(least) + 1e-9)


def likeness(a: Column, b: Column, least: float = NEAR) -> Column:
    """How much two sets of signatures overlap, from 0 to 1; 0 if it is less than ``least``.

    Two empty sets are equal, so their likeness is 1.
    """
    def beginning(x: Column) -> Column:  # of similar sets these parts can't be disjoint
        return F.slice(x, F.lit(1), (F.size(x) - F.ceil(F.size(x) * least - 1e-9) + 1).cast("int"))

    both = F.size(F.array_intersect(a, b))
    overlap = both / (F.size(a) + F.size(b) - both)
    near = (F.abs(length_class(a, least) - length_class(b, least)) <= 1) & F.arrays_overlap(beginning(a), beginning(b))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(~near, 0.0).when(overlap < least, 0.0).otherwise(overlap))
