"""Command-line runner: ``python -m graphlens <job> <data_dir> <out_dir> [--format F]``.

Runs one job over the graph tables in ``data_dir`` and writes its result to
``out_dir`` (Parquet by default, or JSON lines). ``--list`` prints the job names.

Jobs over tab-separated graph files take the files instead of a data folder:
``python -m graphlens <job> <out_dir> --nodes FILE... --edges FILE...``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from graphlens.plans import (
    approx,
    candidates,
    files,
    graph_stats,
    incremental,
    link_prediction,
    profiles,
    property_graph,
    rankings,
    requests,
)

JOBS = {
    "compound_association_counts": rankings.compound_association_counts,
    "disease_drug_histogram": rankings.disease_drug_histogram,
    "top_compound_names": rankings.top_compound_names,
    "top_compound_names_keep_unknown": rankings.top_compound_names_keep_unknown,
    "build_disease_profiles": profiles.build_disease_profiles,
    "disease_profile_lookup": profiles.disease_profile_lookup,
    "profile_report": profiles.profile_report,
    "export_profiles_json": profiles.export_profiles_json,
    "candidate_pairs": candidates.candidate_pairs,
    "candidate_support_counts": candidates.candidate_support_counts,
    "repurposing_candidates": candidates.repurposing_candidates,
    "repurposing_candidates_all": candidates.repurposing_candidates_all,
    "repurposing_candidates_any": candidates.repurposing_candidates_any,
    "candidate_summary": candidates.candidate_summary,
    "export_candidates_json": candidates.export_candidates_json,
    "treatment_gene_support": candidates.treatment_gene_support,
    "build_property_graph": property_graph.build_property_graph,
    "match_hop": property_graph.match_hop,
    "property_graph_nodes": property_graph.property_graph_nodes,
    "signature_reversal": property_graph.signature_reversal,
    "signature_reversal_mirror": property_graph.signature_reversal_mirror,
    "validate_requests": requests.validate_requests,
    "request_status_counts": requests.request_status_counts,
    "request_answers": requests.request_answers,
    "merge_nodes": incremental.merge_nodes,
    "node_current_names": incremental.node_current_names,
    "current_edges": incremental.current_edges,
    "merge_edges": incremental.merge_edges,
    "merge_profiles": incremental.merge_profiles,
    "profile_snapshots_by_batch": incremental.profile_snapshots_by_batch,
    "edge_growth_by_batch": incremental.edge_growth_by_batch,
    "scan_edges": files.scan_edges,
    "scan_nodes": files.scan_nodes,
    "scan_edges_whitespace": files.scan_edges_whitespace,
    "scan_nodes_whitespace": files.scan_nodes_whitespace,
    "malformed_lines": files.malformed_lines,
    "write_nodes_by_kind": files.write_nodes_by_kind,
    "approx_compound_gene_counts": approx.approx_compound_gene_counts,
    "approx_top_compounds": approx.approx_top_compounds,
    "approx_candidate_counts": approx.approx_candidate_counts,
    "approx_degree_quantiles": approx.approx_degree_quantiles,
    "treats_link_prediction": link_prediction.treats_link_prediction,
    "filter_edges_by_type": graph_stats.filter_edges_by_type,
    "distinct_pairs": graph_stats.distinct_pairs,
    "node_degrees": graph_stats.node_degrees,
    "degree_histogram": graph_stats.degree_histogram,
    "compound_gene_histogram": graph_stats.compound_gene_histogram,
    "orient_disease_edges": graph_stats.orient_disease_edges,
    "decode_relations": graph_stats.decode_relations,
    "node_kind_counts": graph_stats.node_kind_counts,
    "metagraph_counts": graph_stats.metagraph_counts,
    "compound_regulation_conflicts": graph_stats.compound_regulation_conflicts,
    "namesake_compounds": graph_stats.namesake_compounds,
    "duplicate_node_ids": graph_stats.duplicate_node_ids,
    "metaedge_counts": graph_stats.metaedge_counts,
    "dangling_edges": graph_stats.dangling_edges,
    "edge_kind_mismatches": graph_stats.edge_kind_mismatches,
    "disease_neighbours_all_types": graph_stats.disease_neighbours_all_types,
}

FILE_JOBS = {
    "rankings_from_files": rankings.rankings_from_files,
    "disease_store_from_files": profiles.disease_store_from_files,
    "property_graph_from_files": property_graph.property_graph_from_files,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="graphlens", description="Run one graph job and store its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folders", nargs="*", help="folder holding <table>.parquet (not for file jobs), then the output folder")
    parser.add_argument("--nodes", nargs="+", metavar="FILE", help="node files of a file job")
    parser.add_argument("--edges", nargs="+", metavar="FILE", help="edge files of a file job")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS | FILE_JOBS)))
        return 0
    if args.job in FILE_JOBS:
        if len(args.folders) != 1 or not (args.nodes and args.edges):
            parser.error("give an output folder, --nodes and --edges")
        job, inputs = FILE_JOBS[args.job], (args.nodes, args.edges)
    else:
        if args.job not in JOBS or len(args.folders) != 2 or args.nodes or args.edges:
            parser.error("give a known job, a data folder and an output folder")
        job, inputs = JOBS[args.job], args.folders[:1]
    spark = SparkSession.builder.appName(f"graphlens-{args.job}").getOrCreate()
    result = job(spark, *inputs)
    writer = result.write.mode("overwrite")
    (writer.json if args.format == "json" else writer.parquet)(args.folders[-1])
    return 0


if __name__ == "__main__":
    sys.exit(main())
