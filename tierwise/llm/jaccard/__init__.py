"""Exact Jaccard similarity join on word shingles, using set relations to avoid redundant work.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

1. `sets`: convert texts to shingle sets and deduplicate identical sets.
2. `families`: store a set that closely resembles another, its base, as a difference from that base.
3. `index`: build an inverted index of each family's rarest shingles, blocked by set size and
   position. Probes skip blocks whose positions are too late to reach the similarity threshold.
4. `answers`: compute the overlap of two bases once per tile of members, then derive the members'
   overlaps from it and their differences.

`join` orchestrates these steps. Families and shingle order affect only the cost, never the result.
"""
