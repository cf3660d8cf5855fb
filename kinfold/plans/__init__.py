"""The model catalog, its dependency graph, and the jobs that build models in dependency order."""
