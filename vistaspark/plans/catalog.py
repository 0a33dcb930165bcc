"""Every ready-made job by name: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from vistaspark.plans import detection_jobs as det
from vistaspark.plans import file_jobs as files
from vistaspark.plans import image_jobs as img
from vistaspark.plans import label_jobs as lab
from vistaspark.plans import model_jobs as mdl
from vistaspark.plans import stream_jobs as stm

JOBS = {
    "annotate_faces": files.annotate_faces,
    "annotate_faces_by_camera": files.annotate_faces_by_camera,
    "annotate_images_table": mdl.annotate_images_table,
    "ingest_images_table": files.ingest_images_table,
    "load_cascades": mdl.load_cascades,
    "merge_latest_detections": det.merge_latest_detections,
    "read_images": files.read_images,
    "image_metadata": img.image_metadata,
    "image_pixels": img.image_pixels,
    "to_grayscale": img.to_grayscale,
    "equalize_histogram": img.equalize_histogram,
    "detect_faces": mdl.detect_faces,
    "detect_raw_hits_window": mdl.detect_raw_hits_window,
    "group_boxes": det.group_boxes,
    "explode_faces": det.explode_faces,
    "draw_boxes": mdl.draw_boxes,
    "redact_faces": mdl.redact_faces,
    "train_cascade": mdl.train_cascade,
    "output_path": files.output_path,
    "write_images": files.write_images,
    "count_images": img.count_images,
    "downscale_image": img.downscale_image,
    "cascade_stumps": mdl.cascade_stumps,
    "validate_images": img.validate_images,
    "gray_histograms": img.gray_histograms,
    "duplicate_images": img.duplicate_images,
    "duplicate_files": files.duplicate_files,
    "file_decode_report": files.file_decode_report,
    "output_name_clashes": files.output_name_clashes,
    "file_inventory": files.file_inventory,
    "image_stats_by_camera": img.image_stats_by_camera,
    "brightness_contrast": img.brightness_contrast,
    "low_contrast_images": img.low_contrast_images,
    "pixel_totals": img.pixel_totals,
    "dedupe_detections": det.dedupe_detections,
    "clip_boxes": det.clip_boxes,
    "faces_per_image": det.faces_per_image,
    "face_count_histogram": det.face_count_histogram,
    "faces_per_camera_day": det.faces_per_camera_day,
    "top_cameras_by_faces": det.top_cameras_by_faces,
    "run_summary": det.run_summary,
    "detection_latency": det.detection_latency,
    "run_disagreement": det.run_disagreement,
    "camera_sessions": det.camera_sessions,
    "consensus_boxes": det.consensus_boxes,
    "clean_annotations": lab.clean_annotations,
    "annotation_orphans": lab.annotation_orphans,
    "unlabelled_images": lab.unlabelled_images,
    "match_detections_to_labels": lab.match_detections_to_labels,
    "evaluate_runs": lab.evaluate_runs,
    "best_run_per_cascade": lab.best_run_per_cascade,
    "detection_recall_by_face_size": lab.detection_recall_by_face_size,
    "missed_faces": lab.missed_faces,
    "false_positive_boxes": lab.false_positive_boxes,
    "evaluate_runs_by_camera": lab.evaluate_runs_by_camera,
    "annotator_agreement": lab.annotator_agreement,
    "run_regressions": lab.run_regressions,
    "hard_negative_crops": lab.hard_negative_crops,
    "calibrate_min_neighbors": lab.calibrate_min_neighbors,
    "approx_distinct_origins_per_camera": det.approx_distinct_origins_per_camera,
    "approx_box_width_quantiles": det.approx_box_width_quantiles,
    "approx_heavy_origins": det.approx_heavy_origins,
    "sample_images_per_camera": img.sample_images_per_camera,
    "detections_without_image": det.detections_without_image,
    "images_without_detections": det.images_without_detections,
    "invalid_rate_by_camera_day": img.invalid_rate_by_camera_day,
    "face_size_distribution": det.face_size_distribution,
    "face_index_history": det.face_index_history,
    "face_index_as_of": det.face_index_as_of,
    "reports_per_host_day": det.reports_per_host_day,
    "stale_face_index_entries": det.stale_face_index_entries,
    "runs_with_unusable_models": mdl.runs_with_unusable_models,
    "duplicate_face_labels": lab.duplicate_face_labels,
    "detect_faces_by_run": mdl.detect_faces_by_run,
    "annotate_faces_stream": stm.annotate_faces_stream,
    "ingest_images_stream": stm.ingest_images_stream,
    "stream_merge_latest_detections": stm.stream_merge_latest_detections,
    "stream_faces_per_camera_window": stm.stream_faces_per_camera_window,
    "stream_dedupe_detections": stm.stream_dedupe_detections,
}
