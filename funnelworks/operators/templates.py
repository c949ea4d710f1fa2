"""Orphaned page paths summed up as a few templates, such as ``/item/*``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.sources.storage import Workspace

VARIABLE = "*"


def _parts(page: Column) -> Column:
    """The path before any query or fragment, cut at every slash."""
    return F.split(F.regexp_extract(page, r"\A[^?#]*", 0), "/")


def page_templates(pages: DataFrame, most: int = 20, fixed: int = 2) -> DataFrame:
    """Each distinct page with its template: page, template.

    Paths are walked part by part, as through a prefix tree. Where pages that have
    been alike so far go on in more than ``most`` different ways, that part is
    variable in all of them. The first ``fixed`` parts never are. A group of at most ``most``
    pages cannot branch that often any more, so its pages are finished at once, and only
    large groups are walked further.
    """
    space = Workspace(pages.sparkSession, "page-templates")
    walked = pages.select("page").where("page IS NOT NULL").distinct().withColumn("parts", _parts(F.col("page"))) \
        .select("page", F.slice("parts", 1, fixed).alias("done"), F.slice("parts", fixed + 1, 2**31 - 1).alias("rest"))
    finished, depth = [], 0
    while True:
        walked = space.store(walked, f"depth{depth}")
        sizes = walked.where(F.size("rest") > 0).groupBy("done", F.col("rest")[0].alias("next")).agg(F.count(F.lit(1)).alias("n")) \
            .groupBy("done").agg(F.count(F.lit(1)).alias("ways"), F.sum("n").alias("n"))
        large = space.store(sizes.where(F.col("n") > most).select("done", (F.col("ways") > most).alias("variable")), f"large{depth}")
        going = F.size("rest") > 0
        finished.append(walked.join(large, "done", "left").where(~going | F.col("variable").isNull()).select("page", F.concat("done", "rest").alias("parts")))
        if large.isEmpty():
            break
        part = F.when(F.col("variable"), F.lit(VARIABLE)).otherwise(F.col("rest")[0])
        walked = walked.where(going).join(large, "done") \
            .select("page", F.concat("done", F.array(part)).alias("done"), F.slice("rest", 2, 2**31 - 1).alias("rest"))
        depth += 1
    out = finished[0]
    for more in finished[1:]:
        out = out.union(more)
    opened = F.regexp_extract("page", r"[?#]", 0)
    return out.select("page", F.concat(F.array_join("parts", "/"), F.when(opened != "", F.concat(opened, F.lit(VARIABLE))).otherwise("")).alias("template"))


def orphan_path_templates(silver: DataFrame, pages: DataFrame, most: int = 20) -> DataFrame:
    """Templates of the paths that match no clean page, with their pages, sessions and users."""
    known = pages.select("page").where("page IS NOT NULL").distinct()
    orphans = silver.select("page", "user_id").where("page IS NOT NULL").join(known, "page", "left_anti") \
        .groupBy("page", "user_id").agg(F.count(F.lit(1)).alias("sessions"))
    space = Workspace(silver.sparkSession, "orphans")
    visits = space.store(orphans, "visits")
    templates = space.store(page_templates(visits, most), "templates")
    traffic = visits.join(templates, "page").groupBy("template", "user_id").agg(F.sum("sessions").alias("sessions")) \
        .groupBy("template").agg(F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("users"))
    return templates.groupBy("template").agg(F.count(F.lit(1)).alias("pages")).join(traffic, "template").select("template", "pages", "sessions", "users")
