"""Jobs over the merged posting table of a data folder.

Each function takes ``(spark, data_dir)``, reads ``postings`` from the folder
and returns the job's DataFrame.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import clean, derive, merge, models, quality, repeats, reports, reshape, sketches, skills
from jobscope.plans.workspace import run_dir
from jobscope.sources import files
from jobscope.sources.tables import load_table


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "postings")


def annual_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly pay of every posting."""
    return derive.with_annual_salary(_postings(spark, data_dir)).select("idx", "annual_salary")


def monthly_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly salary midpoint of every posting."""
    return derive.with_monthly_midpoint(_postings(spark, data_dir)).select("idx", "midpoint")


def explode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per keyword occurrence."""
    return derive.explode_keywords(_postings(spark, data_dir))


def area_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District and zone of postings whose location reaches zone level."""
    return derive.with_area_parts(_postings(spark, data_dir)).select("idx", "district", "zone")


def salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_by_category(_postings(spark, data_dir))


def salary_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_by_sub_category(_postings(spark, data_dir))


def salary_by_category_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_by_category_experience(_postings(spark, data_dir))


def postings_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.postings_by_category(_postings(spark, data_dir))


def keyword_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.keyword_popularity(_postings(spark, data_dir))


def keyword_popularity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.keyword_popularity_by_category(_postings(spark, data_dir))


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_by_experience(_postings(spark, data_dir))


def salary_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_by_education(_postings(spark, data_dir))


def experience_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.experience_by_scale(_postings(spark, data_dir))


def education_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.education_by_scale(_postings(spark, data_dir))


def postings_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.postings_by_company(_postings(spark, data_dir))


def postings_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.postings_by_zone(_postings(spark, data_dir))


def postings_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.postings_by_district(_postings(spark, data_dir))


def salary_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_by_district(_postings(spark, data_dir))


def postings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.postings_by_city(_postings(spark, data_dir))


def salary_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_by_keyword(_postings(spark, data_dir))


def salary_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_by_scale(_postings(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_postings(_postings(spark, data_dir))


def employer_scale_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.employer_scale_conflicts(_postings(spark, data_dir))


def nonstandard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nonstandard_labels(_postings(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose pay is implausible next to comparable ones."""
    return quality.salary_outliers(_postings(spark, data_dir))


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings numbered 0..n-1 in ``idx`` order."""
    return merge.with_ordered_index(_postings(spark, data_dir).select("idx"), ["idx"], name="row_no")


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Postings in a seeded random order, with their position."""
    postings = _postings(spark, data_dir)
    shuffled = merge.with_shuffled_position(postings, seed=seed, name="position", unique=["idx"])
    return shuffled.select("position", *postings.columns)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.top_companies(reports.postings_by_company(_postings(spark, data_dir)))


def scale_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.scale_axis(reports.experience_by_scale(_postings(spark, data_dir)))


def report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.salary_by_category(_postings(spark, data_dir))
    return reshape.report_series(
        report, "job_category", ["min_salary_average", "max_salary_average", "year_salary_average"]
    )


def sample_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sample_postings(_postings(spark, data_dir), fraction=0.01, seed=0)


def keyword_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.keyword_heavy_hitters(_postings(spark, data_dir), k=20)


def distinct_employers_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_employers_by_district(_postings(spark, data_dir))


def salary_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.salary_quantiles_by_category(_postings(spark, data_dir))


def write_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings saved as a multi-part CSV dataset and read back."""
    folder = run_dir(spark, "write_postings")
    files.write_postings(_postings(spark, data_dir), folder, index_col="idx")
    return files.read_postings(spark, folder, multi_line=True)


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted monthly midpoint for held-out postings (``idx % 5 == 0``)."""
    return models.salary_model(_postings(spark, data_dir))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted job category for held-out and uncategorised postings."""
    return models.category_classifier(_postings(spark, data_dir))


def salary_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each job category pays in each city."""
    return reports.salary_by_city_category(_postings(spark, data_dir))


def employer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, job categories and pay of every employer."""
    return reports.employer_profile(_postings(spark, data_dir))


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings in one spelling, with the number of their copies."""
    return clean.clean_postings(_postings(spark, data_dir))


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that employers ask for together, and how far that exceeds chance."""
    folder = run_dir(spark, "keyword_lists")
    clean_postings(spark, data_dir).select("keywords").write.parquet(folder)
    return clean.keyword_pairs(spark.read.parquet(folder))


def skill_sets(spark: SparkSession, data_dir: str, min_share: Fraction = Fraction(1, 200)) -> DataFrame:
    """The further skill that employers ask for with two or more others."""
    folder = run_dir(spark, "skill_sets")
    clean_postings(spark, data_dir).select("keywords").write.parquet(f"{folder}/lists")
    sets, total = skills.frequent_sets(spark.read.parquet(f"{folder}/lists"), min_share)
    sets.write.parquet(f"{folder}/sets")
    return skills.skill_rules(spark.read.parquet(f"{folder}/sets"), total)


def employer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers that the company reports split over several names."""
    return repeats.employer_aliases(_postings(spark, data_dir))


def reposted_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies that demand reports count more than once because they were edited and posted again."""
    return repeats.reposted_vacancies(clean_postings(spark, data_dir))
