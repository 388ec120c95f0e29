"""Jobs that prepare text for training language models: filtering, near-duplicate removal,
benchmark decontamination, chat threads, token files and packing.

Every operator takes a DataFrame and names the columns it reads; NULL texts count as empty.
"""
