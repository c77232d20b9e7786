"""Multi-step pipelines that read input files and write their results to an output directory."""
