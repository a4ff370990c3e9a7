"""End-to-end jobs: each reads the raw tables under a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir)``; jobs that must persist
results write them to the versioned store under the session's shared folder.
"""
