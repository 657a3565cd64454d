"""Graph analysis of the trip network, with zones as nodes and trip routes as edges."""
