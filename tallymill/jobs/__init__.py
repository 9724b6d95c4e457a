"""End-to-end batch jobs that read input paths and write results under ``output``.

Each job returns its main result, read back from storage. Unless documented otherwise, a rerun
overwrites the job's own directories and leaves the rest of ``output`` unchanged.
"""
