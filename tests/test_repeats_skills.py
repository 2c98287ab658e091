"""Employers and vacancies counted more than once, and skills asked for together, on hand-written rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

from jobscope.operators import repeats, skills
from jobscope.schema import INT_COLUMNS, POSTING_COLUMNS


def test_employer_aliases(spark):
    names = (
        ["星海科技"] * 2 + ["星海科技有限公司"] * 3 + ["星海 科技股份有限公司"] * 3 + ["星海科技集团"]
        + ["ＡＢＣ　网络有限责任公司", "abc网络"] + ["有限公司", " 有限公司", None, "独有限公司", ""]
    )
    found = repeats.employer_aliases(spark.createDataFrame([(n,) for n in names], "company_name string"))
    sea = "星海 科技股份有限公司"
    assert {tuple(r) for r in found.collect()} == {
        ("星海科技", sea, 2), ("星海科技有限公司", sea, 3), (sea, sea, 3),
        ("ＡＢＣ　网络有限责任公司", "abc网络", 1), ("abc网络", "abc网络", 1),
    }


def test_reposted_vacancies(spark):
    base = dict.fromkeys(POSTING_COLUMNS) | {"company_name": "f", "job_name": "Java工程师", "job_area": "a·b·c", "min_salary": 10, "keywords": ["java"]}
    edits = [
        {}, {"job_name": "java 工程师（急聘）", "min_salary": 12}, {"annual_bonus": "13薪"}, {"job_name": "JAVA工程师"},
        {"company_welfare": "餐补", "min_salary": 12}, {"company_welfare": "餐补", "keywords": ["java", "c"]},
        {"job_name": "C++工程师"}, {"job_area": "a·b·d"}, {"company_name": None}, {"company_name": None, "min_salary": 1},
        {"job_name": "【急聘】"}, {"job_name": "（急聘）"}, {"education_requirement": "本科"},
    ]
    kinds = {c: "int" if c in INT_COLUMNS else "string" for c in POSTING_COLUMNS} | {"keywords": "array<string>"}
    rows = [(i, *(base | edit).values()) for i, edit in enumerate(edits)]
    cleaned = spark.createDataFrame(rows, "idx long, " + ", ".join(f"{c} {k}" for c, k in kinds.items()))
    found = {tuple(r) for r in repeats.reposted_vacancies(cleaned).collect()}
    reposts = [(1, 0, "pay"), (2, 0, "pay"), (3, 0, "title"), (4, 1, "benefits")]
    assert found == {(idx, "f", "java工程师", first, edited) for idx, first, edited in reposts}


def test_skill_rules_match_brute_force(spark):
    draw = random.Random(3)
    lists = [draw.sample("abcdefg", draw.randint(0, 6)) for _ in range(300)]
    filled = [set(x) for x in lists if x]
    sets = Counter(s for x in filled for k in range(1, 8) for s in itertools.combinations(sorted(x), k))
    share = Fraction(sorted(sets.values())[-60], len(filled))  # some set has exactly this share
    expected = set()
    for found, n in sets.items():
        for also in found if len(found) > 2 and n >= share * len(filled) else ():
            given = tuple(x for x in found if x != also)
            expected.add((given, also, n, round(n / sets[given], 9), round(n * len(filled) / sets[given] / sets[(also,)], 9)))
    frequent, total = skills.frequent_sets(spark.createDataFrame([(x,) for x in lists], "keywords array<string>"), share)
    got = skills.skill_rules(frequent, total).collect()
    assert expected and len(got) == len(expected)
    assert {(tuple(r.given), r.also, r.postings, round(r.confidence, 9), round(r.lift, 9)) for r in got} == expected


def test_no_skills(spark):
    for lists in ([], [([],)]):
        frequent, total = skills.frequent_sets(spark.createDataFrame(lists, "keywords array<string>"), Fraction(1, 200))
        assert skills.skill_rules(frequent, total).collect() == []
