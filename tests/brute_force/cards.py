"""Connected components of vehicles that share cards, found by breadth-first search from each vehicle."""

from collections import defaultdict

from tests.brute_force import values as v


def find_reachable(graph, start):
    visited, frontier = {start}, {start}
    while frontier:
        frontier = set().union(*(graph[node] for node in frontier)) - visited
        visited |= frontier
    return visited


def card_sharing_groups(sample):
    graph, plates = defaultdict(set), set()
    for event in sample.rows("fuel_events"):
        plate, card = v.plate(event["plate"]), v.normalize_identifier(event["card_no"])
        plates.add(plate)
        if plate and card:
            graph[plate].add(("card", card))
            graph["card", card].add(plate)
    groups = {plate: find_reachable(graph, plate) for plate in plates - {""}}
    return [
        {
            "plate": plate,
            "group_plate": min(group & plates),
            "group_vehicles": len(group & plates),
            "group_cards": len(group - plates),
        }
        for plate, group in groups.items()
    ]
