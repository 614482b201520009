"""Spatial analysis: map layers, hot spots, facilities and patrol placement."""

from blotter.plans.maps.facilities import incidents_near_facilities, nearest_station
from blotter.plans.maps.hot_spots import grid_hot_spots, hot_spot_backtest
from blotter.plans.maps.patrols import patrol_centres, patrol_post_cover
from blotter.plans.maps.surfaces import density_surface, map_tile_counts
from blotter.plans.maps.terrain import facility_risk_terrain

__all__ = [
    "density_surface",
    "facility_risk_terrain",
    "grid_hot_spots",
    "hot_spot_backtest",
    "incidents_near_facilities",
    "map_tile_counts",
    "nearest_station",
    "patrol_centres",
    "patrol_post_cover",
]
