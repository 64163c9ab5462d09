"""Check every query that can be expressed in SQL against its reference SQL statement."""

from linkweave.plans import (
    changes,
    changes_sql,
    components,
    components_sql,
    dumps,
    dumps_sql,
    edge_lists,
    edge_lists_sql,
    links,
    links_sql,
    redirects,
    redirects_sql,
    structure,
    structure_sql,
)
from tests.support import assert_matches_sql, parametrize_queries

STATEMENTS = {
    components.link_components_job: components_sql.LABELS_WITH_SIZES,
    components.components_restart: components_sql.RESUMED_LABELS,
    components.convergence_log: components_sql.CONVERGENCE_LOG,
    components.component_snapshots: components_sql.COMPONENT_SNAPSHOTS,
    components.component_labels: components_sql.COMPONENT_LABELS,
    components.labels_preview: components_sql.LABELS_PREVIEW,
    components.component_sizes: components_sql.COMPONENT_SIZES,
    components.top_components: components_sql.TOP_COMPONENTS,
    components.component_summary: components_sql.COMPONENT_SUMMARY,
    components.component_members: components_sql.COMPONENT_MEMBERS,
    components.component_member_chunks: components_sql.COMPONENT_MEMBER_CHUNKS,
    components.components_with_singletons: components_sql.COMPONENTS_WITH_SINGLETONS,
    components.component_size_distribution: components_sql.COMPONENT_SIZE_DISTRIBUTION,
    components.component_profiles: components_sql.COMPONENT_PROFILES,
    components.component_links: components_sql.COMPONENT_LINKS,
    components.largest_component_export: components_sql.LARGEST_COMPONENT_PAIRS,
    components.weak_components: components_sql.WEAK_COMPONENTS,
    components.component_paths: components_sql.COMPONENT_PATHS,
    links.mutual_links_job: links_sql.MUTUAL_LINKS,
    links.mutual_links: links_sql.MUTUAL_LINKS,
    links.link_target_map: links_sql.LINK_TARGET_MAP,
    links.article_links: links_sql.ARTICLE_LINKS,
    links.resolved_edges: links_sql.RESOLVED_EDGES,
    links.mutual_links_all_namespaces: links_sql.MUTUAL_LINKS_ALL_NAMESPACES,
    links.link_graph_export: links_sql.NUMBERED_EDGES,
    links.link_fates: links_sql.LINK_FATES,
    links.wanted_pages: links_sql.WANTED_PAGES,
    links.missing_title_matches: links_sql.MISSING_TITLE_MATCHES,
    links.namespace_link_matrix: links_sql.NAMESPACE_LINK_MATRIX,
    redirects.redirect_map: redirects_sql.REDIRECT_MAP,
    redirects.redirect_final_targets: redirects_sql.REDIRECT_FINAL_TARGETS,
    redirects.mutual_links_full_redirects: redirects_sql.MUTUAL_LINKS_FULL_REDIRECTS,
    redirects.redirect_audit: redirects_sql.REDIRECT_AUDIT,
    redirects.redirect_effect_on_pairs: redirects_sql.REDIRECT_EFFECT_ON_PAIRS,
    edge_lists.edge_list_components_job: edge_lists_sql.EDGE_LIST_COMPONENTS,
    edge_lists.reciprocal_edges: edge_lists_sql.RECIPROCAL_EDGES,
    edge_lists.undirected_edges: edge_lists_sql.UNDIRECTED_EDGES,
    edge_lists.seed_labels: edge_lists_sql.SEED_LABELS,
    edge_lists.label_propagation_step: edge_lists_sql.LABELS_AFTER_ONE_STEP,
    edge_lists.label_changes: edge_lists_sql.LABEL_CHANGES,
    edge_lists.components_round_cap: edge_lists_sql.LABELS_AFTER_FIVE_STEPS,
    dumps.dump_load_profile: dumps_sql.COLUMN_PROFILE,
    dumps.dump_validation: dumps_sql.VIOLATION_COUNTS,
    dumps.json_dump_ingest: dumps_sql.JSON_FILE_OUTCOMES,
    dumps.json_lines_store: dumps_sql.REDIRECT_ROWS,
    dumps.parquet_store: dumps_sql.PAGELINK_ROWS,
    structure.page_degrees: structure_sql.PAGE_DEGREES,
    structure.unlinked_articles: structure_sql.UNLINKED_ARTICLES,
    structure.most_linked_pages: structure_sql.MOST_LINKED_PAGES,
    structure.link_reciprocity: structure_sql.LINK_RECIPROCITY,
    structure.one_way_links: structure_sql.ONE_WAY_LINKS,
    structure.mutual_triangles: structure_sql.MUTUAL_TRIANGLES,
    structure.similar_pages: structure_sql.SIMILAR_PAGES,
    structure.page_rank: structure_sql.PAGE_RANK,
    structure.click_distances: structure_sql.CLICK_DISTANCES,
    structure.link_communities: structure_sql.LINK_COMMUNITIES,
    changes.pagelinks_merge: changes_sql.MERGED_LINKS,
    changes.mutual_links_refresh: changes_sql.PAIR_CHANGES,
    changes.components_refresh: changes_sql.OLD_AND_NEW_LABELS,
    changes.component_lineage: changes_sql.COMPONENT_LINEAGE,
    changes.mutual_link_history: changes_sql.PAIR_PERIODS,
    changes.components_backfill_job: changes_sql.DAILY_LABELS,
}


@parametrize_queries(*STATEMENTS)
def test_query_matches_reference_sql(result, query, root):
    assert_matches_sql(result, STATEMENTS[query], root)
