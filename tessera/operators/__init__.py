"""DataFrame-to-DataFrame operators: ratings, similarity, neighbours, rules, recommendations,
evaluation, links and profiles."""
