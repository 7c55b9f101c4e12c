SELECT ts, hostname, gpu_id, uuid, max(model_name) AS model_name,
       coalesce(max(value) FILTER (metric_name = 'DCGM_FI_DEV_GPU_UTIL'), max(value) FILTER (metric_name = 'gpu_util')) AS gpu_util,
       coalesce(max(value) FILTER (metric_name = 'DCGM_FI_DEV_GPU_TEMP'), max(value) FILTER (metric_name = 'gpu_temp')) AS gpu_temp,
       coalesce(max(value) FILTER (metric_name = 'DCGM_FI_DEV_FB_USED'), max(value) FILTER (metric_name = 'fb_used')) AS fb_used,
       max(value) FILTER (metric_name = 'DCGM_FI_DEV_FB_FREE') AS fb_free,
       coalesce(max(value) FILTER (metric_name = 'DCGM_FI_DEV_POWER_USAGE'), max(value) FILTER (metric_name = 'power_usage')) AS power_usage,
       max(value) FILTER (metric_name = 'DCGM_FI_DEV_SM_CLOCK') AS sm_clock,
       max(value) FILTER (metric_name = 'DCGM_FI_DEV_MEM_CLOCK') AS mem_clock,
       max(value) FILTER (metric_name = 'DCGM_FI_DEV_MEMORY_TEMP') AS memory_temp,
       max(value) FILTER (metric_name = 'DCGM_FI_DEV_MEM_COPY_UTIL') AS mem_copy_util,
       max(value) FILTER (metric_name = 'DCGM_FI_PROF_GR_ENGINE_ACTIVE') AS gr_engine_active,
       max(value) FILTER (metric_name = 'DCGM_FI_DEV_XID_ERRORS') AS xid_errors,
       max(value) FILTER (metric_name = 'DCGM_FI_DEV_PCIE_REPLAY_COUNTER') AS pcie_replay_counter,
       count(*) AS readings
FROM gpu_metrics
GROUP BY ts, hostname, gpu_id, uuid
