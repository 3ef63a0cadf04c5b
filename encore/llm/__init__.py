"""Preparing text corpora for language models: filters, links between near
copies, pseudonyms, tokens and scores, each as a job on Spark DataFrames."""
