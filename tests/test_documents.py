from docweave.operators.documents import build_documents
from docweave.plans import build
from docweave.sources.tables import read_sources
from tests.util import assert_same, duck


def test_build_documents_matches_literal_join(spark, sf001):
    assert_same(build.build_documents(spark, sf001), duck(sf001), build.BUILD_DOCUMENTS_SQL)


def test_build_documents_odd_rows(spark, odd):
    assert_same(build.build_documents(spark, odd), duck(odd), build.BUILD_DOCUMENTS_SQL)


def test_links_of_most_films_are_not_picked_out_first(spark, sf001):
    """The join with the films drops the other links, so only the films meet the keys."""
    t = read_sources(spark, sf001)
    tables = t["film_work"], t["genre_film_work"], t["genre"], t["person_film_work"], t["person"]
    most, few = t["film_work"].select("id").where("id > '2'"), t["film_work"].select("id").where("id > 'f'")
    for keys, joins in ((most, 1), (few, 3)):
        built = build_documents(*tables, keys=keys)
        plan = built._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("LeftSemi") == 1 if joins == 1 else plan.count("LeftSemi") >= joins
        whole = build_documents(*tables).join(keys, "id", "left_semi")
        assert built.exceptAll(whole).isEmpty() and whole.exceptAll(built).isEmpty()
