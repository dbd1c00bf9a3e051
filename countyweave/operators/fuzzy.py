"""Fuzzy name matching within edit distance 1, using equi-joins instead of pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def one_edit_matches(
    left: DataFrame,
    right: DataFrame,
    block_cols: Sequence[str],
    name_col: str,
    longest_right: int,
) -> DataFrame:
    """Pair each distinct left name with every right name (``match``) at an edit ``distance`` of 0 or 1.

    Names match only if their blocking keys, ``block_cols``, are equal. Each name is indexed by every pattern
    formed by replacing a character with a gap or inserting a gap. Two names are within one insertion, deletion
    or substitution if and only if they share a pattern, so the join produces only true matches.

    ``longest_right`` is an upper bound on the length of the right names. Left names too long to match are
    filtered out before pattern expansion, whose cost is quadratic in name length.
    """
    lhs = (
        left.select(*block_cols, name_col)
        .filter(f"length({name_col}) <= {longest_right + 1}")
        .distinct()
    )
    rhs = right.selectExpr(*block_cols, f"{name_col} AS match").distinct()
    joined = _with_gap_patterns(lhs, name_col).join(
        _with_gap_patterns(rhs, "match"), [*block_cols, "_pattern"]
    )
    pairs = joined.select(*block_cols, name_col, "match").distinct()
    return pairs.selectExpr("*", f"levenshtein({name_col}, match) AS distance").filter(
        "distance <= 1"
    )


def _with_gap_patterns(df: DataFrame, name_col: str) -> DataFrame:
    """Hash each gap's prefix and suffix into ``_pattern``. Even gaps fall between characters; odd gaps replace one."""
    gaps = df.selectExpr("*", f"explode(sequence(0, 2 * length({name_col}))) AS _gap")
    prefix = f"left({name_col}, int(_gap DIV 2))"
    suffix = f"substr({name_col}, int((_gap + 1) DIV 2) + 1)"
    return gaps.selectExpr(*df.columns, f"xxhash64({prefix}, {suffix}) AS _pattern")
