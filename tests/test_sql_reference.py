"""Each job against its reference SQL, on the regular and the odd tables."""

import pytest

from docweave.plans import build, catalogue, sync
from tests.util import assert_same, duck

CASES = {
    "table_scan": (build.table_scan, build.TABLE_SCAN_SQL),
    "project_document": (build.project_document, build.PROJECT_DOCUMENT_SQL),
    "join_genres": (build.join_genres, build.JOIN_GENRES_SQL),
    "join_people": (build.join_people, build.JOIN_PEOPLE_SQL),
    "group_by_film": (build.group_by_film, build.GROUP_BY_FILM_SQL),
    "collect_genres": (build.collect_genres, build.COLLECT_GENRES_SQL),
    "collect_people_by_role": (build.collect_people_by_role, build.COLLECT_PEOPLE_BY_ROLE_SQL),
    "person_struct": (build.person_struct_job, build.PERSON_STRUCT_SQL),
    "extract_names": (build.extract_names, build.EXTRACT_NAMES_SQL),
    "latest_linked_change": (build.latest_linked_change, build.LATEST_LINKED_CHANGE_SQL),
    "build_person_documents": (catalogue.build_person_documents, catalogue.PERSON_DOCUMENTS_SQL),
    "audit_sources": (catalogue.audit_sources, catalogue.SOURCE_FAULTS_SQL),
    "change_scan": (sync.change_scan, sync.CHANGE_SCAN_SQL),
    "load_watermarks": (sync.load_watermarks, sync.LOAD_WATERMARKS_SQL),
    "advance_watermarks": (sync.advance_watermarks, sync.ADVANCE_WATERMARKS_SQL),
    "affected_films": (sync.affected_films, sync.AFFECTED_FILMS_SQL),
    "changed_keys_union": (sync.changed_keys_union, sync.CHANGED_KEYS_UNION_SQL),
    "restrict_to_keys": (sync.restrict_to_keys, sync.RESTRICT_TO_KEYS_SQL),
    "order_by_change": (sync.order_by_change, sync.ORDER_BY_CHANGE_SQL),
    "refresh_changed_films": (sync.refresh_changed_films, sync.REFRESH_CHANGED_FILMS_SQL),
    "refresh_by_genre": (sync.refresh_by_genre, sync.REFRESH_BY_GENRE_SQL),
    "refresh_by_person": (sync.refresh_by_person, sync.REFRESH_BY_PERSON_SQL),
    "text_casts": (sync.text_casts, sync.TEXT_CASTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)
