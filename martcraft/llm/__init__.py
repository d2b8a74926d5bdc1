"""Preparation of text corpora for training language models: de-duplication, filters,
classifiers, tokenisation and packing, each as a Spark job over whole documents."""
