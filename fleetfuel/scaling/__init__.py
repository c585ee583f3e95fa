"""General building blocks that keep work spread over the cluster. They know nothing about fuel."""
