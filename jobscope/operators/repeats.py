"""What is counted more than once under different names: employers and vacancies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.clean import plain_form

#: Endings that tell a company's legal form, not which company it is.
LEGAL_FORMS = ("股份有限公司", "有限责任公司", "有限公司")

#: Remarks in a job title, such as "urgent", once full-width brackets are plain ones.
_REMARK = r"\([^()]*\)|\[[^\[\]]*\]|【[^【】]*】"

#: What an employer may change when it posts a vacancy again: one of these at a time.
EDITS = {
    "pay": ["min_salary", "max_salary", "annual_bonus"],
    "benefits": ["company_welfare"],
    "keywords": ["keywords"],
}


def employer_aliases(postings: DataFrame) -> DataFrame:
    """Names of employers that appear under two or more names.

    Names are one employer's if they differ only in width, the case of A-Z,
    white space or legal form. ``employer`` is its name with the most postings,
    the smallest of equals. Names are counted first, so a large employer costs
    as much as a small one.
    """
    names = postings.filter("company_name is not null").groupBy("company_name").agg(F.count(F.lit(1)).alias("postings"))
    core = F.regexp_replace(plain_form(F.col("company_name")), f"({'|'.join(LEGAL_FORMS)})\\z", "")
    named = names.withColumn("core", core).filter("core <> ''")
    best = F.min_by("company_name", F.struct(-F.col("postings"), "company_name")).alias("employer")
    several = named.groupBy("core").agg(best, F.count(F.lit(1)).alias("names")).filter("names > 1")
    return named.join(several, "core").select("company_name", "employer", "postings")


def reposted_vacancies(cleaned: DataFrame) -> DataFrame:
    """Postings that repeat an earlier one (lower ``idx``) of the same employer with a small edit.

    ``cleaned`` holds distinct cleaned postings. A repost has the employer,
    area, requirements and title of the other posting and differs in its pay,
    its benefits or its keywords at most; remarks in brackets, case, width and
    white space in the title don't count. Postings without an employer, title
    or area are left out, since they can't be told apart. One row per repost:
    ``repost_of`` is the first posting it repeats and ``edited`` what differs.
    Demand without reposts is the number of postings less these rows.

    Postings meet by a digest of all that may not differ, one for each kind of
    edit, so no two of them are compared and only digests are shuffled.
    """
    title = plain_form(F.col("job_name"))
    bare = F.regexp_replace(title, _REMARK, "")
    known = cleaned.filter("company_name is not null and job_name is not null and job_area is not null")
    rows = known.withColumn("title", F.when(bare != "", bare).otherwise(title))
    same = ["company_name", "title", "job_area", "experience_requirement", "education_requirement"]

    def digest(edit: str) -> Column:
        kept = [c for other, columns in EDITS.items() if other != edit for c in columns]
        return F.struct(F.lit(edit).alias("edited"), F.sha2(F.to_json(F.struct(F.lit(edit), *same, *kept)), 256).alias("rest"))

    alike = rows.select("idx", "company_name", "title", F.inline(F.array(*map(digest, EDITS))))
    first = F.min("idx").over(Window.partitionBy("rest"))
    found = alike.withColumn("repost_of", first).filter("repost_of < idx").groupBy("idx", "company_name", "title", "repost_of")
    # Postings that agree without their pay and also without their benefits agree in everything but the title's spelling.
    edited = found.agg(F.when(F.count(F.lit(1)) > 1, "title").otherwise(F.min("edited")).alias("edited"))
    earliest = F.min(F.struct("repost_of", "edited")).alias("one")
    return edited.groupBy("idx", "company_name", "title").agg(earliest).select("idx", "company_name", "title", "one.*")
