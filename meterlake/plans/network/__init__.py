"""Graph queries that model zones as nodes and trips as edges."""
