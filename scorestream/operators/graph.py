"""Connected components, of any graph and of teams linked through players.

Links are contracted in alternating star steps: every node hands its larger
neighbours to the smallest one it knows, then its smaller ones. Long chains
roughly halve with each round, so the number of rounds grows with the
logarithm of their length. A hub is reduced to its smallest neighbour by a
partial aggregate before any shuffle. The remaining links are written to the
shared checkpoint folder every round, which keeps the lineage one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestream.workspace import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself don't matter, and a link with a null end is
    ignored. Returns ``(node, component)`` for the nodes that have a link to
    another node; all others are components of their own.
    """
    one, other = links.columns
    stars = (
        links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("to"))
        .where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col("node") != F.col("to")))
        .distinct()
    )
    stars = reliable_checkpoint(stars)
    state = _fingerprint(stars)
    while state[0]:
        both = stars.union(stars.select("to", "node"))
        smallest = both.groupBy("node").agg(F.min("to").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        outward = both.join(smallest, "node").where(F.col("to") > F.col("node"))
        outward = outward.select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        smallest = outward.groupBy("node").agg(F.min("to").alias("least"))
        inward = outward.join(smallest, "node").where(F.col("to") != F.col("least")).select("to", "least")
        stars = reliable_checkpoint(inward.union(smallest).toDF("node", "to").distinct())
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    roots = stars.select(F.col("to").alias("node")).distinct()
    return stars.withColumnRenamed("to", "component").union(roots.withColumn("component", F.col("node")))


def _fingerprint(stars: DataFrame) -> tuple[int, int]:
    mixed = F.xxhash64("node", "to")
    row = stars.agg(F.count(F.lit(1)), F.sum(F.shiftright(mixed, 24))).first()
    return row[0], row[1] or 0


def team_user_components(events: DataFrame) -> DataFrame:
    """Per team: the smallest team name of its component and the component's team count."""
    played = events.select("user", "team").distinct()
    first_team = played.groupBy("user").agg(F.min("team").alias("first_team"))
    components = connected_components(played.join(first_team, "user").select("team", "first_team"))
    teams = played.select("team").distinct()
    labels = teams.join(components, teams.team == components.node, "left").select(
        "team", F.coalesce("component", "team").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_teams"))
    return labels.join(sizes, "component").select("team", "component", "component_teams")


def teams_sharing_players(events: DataFrame, min_shared: int = 3) -> DataFrame:
    """Pairs of teams with at least ``min_shared`` common users, their number, and the teams' likeness.

    ``likeness`` is the number of common users over that of all users of
    either team. Pairs are found through common users, and a user of very many
    teams would pair up all of them. So each team first sets aside the
    ``min_shared - 1`` of its users who play for the most teams: two teams with
    ``min_shared`` common users still have another one in common, because the
    common user with the fewest teams is set aside by neither. Users set aside
    are counted only for the pairs found that way.
    """
    members = events.select("team", "user").distinct()
    n_teams = members.groupBy("user").agg(F.count(F.lit(1)).alias("n_teams"))
    busiest = Window.partitionBy("team").orderBy(F.col("n_teams").desc(), F.col("user").desc())
    ordered = members.join(n_teams, "user")
    aside = ordered.withColumn("place", F.row_number().over(busiest)).filter(F.col("place") < min_shared).select("team", "user")
    others = members.join(aside, ["team", "user"], "left_anti")

    first, second = (others.select("user", F.col("team").alias(name)) for name in ("team_a", "team_b"))
    found = first.join(second, "user").filter(F.col("team_a") < F.col("team_b"))
    found = found.groupBy("team_a", "team_b").agg(F.count(F.lit(1)).alias("n"))
    # A user that either team has set aside is common if the other team has it too.
    sides = [("team_a", "team_b"), ("team_b", "team_a")]
    checks = [
        found.join(aside.withColumnRenamed("team", own), own).select("team_a", "team_b", "user", F.col(other).alias("team"))
        for own, other in sides
    ]
    common = checks[0].unionByName(checks[1]).join(members, ["team", "user"], "left_semi")
    common = common.select("team_a", "team_b", "user").distinct().groupBy("team_a", "team_b").agg(F.count(F.lit(1)).alias("n"))
    shared = found.unionByName(common).groupBy("team_a", "team_b").agg(F.sum("n").alias("n_shared"))

    sizes = members.groupBy("team").agg(F.count(F.lit(1)).alias("size"))
    size_a, size_b = (sizes.select(F.col("team").alias(f"team_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    either = F.col("size_a") + F.col("size_b") - F.col("n_shared")
    pairs = shared.filter(F.col("n_shared") >= min_shared).join(size_a, "team_a").join(size_b, "team_b")
    return pairs.select("team_a", "team_b", "n_shared", (F.col("n_shared") / either).alias("likeness"))
