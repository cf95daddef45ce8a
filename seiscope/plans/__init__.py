"""The jobs: each is a function of (spark, data_dir) built on a reusable DataFrame-level
function of the same name with an ``_of`` suffix."""
