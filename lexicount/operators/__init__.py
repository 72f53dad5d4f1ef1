"""DataFrame operators: tokenise, count, merge, rank, group, synthesise, write."""
