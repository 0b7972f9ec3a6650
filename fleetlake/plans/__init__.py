"""Domain jobs. Each module holds DataFrame-level pipeline functions, the jobs
that run them over a folder of feed tables, and reference SQL for checking."""
